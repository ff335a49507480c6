from layercake.llm.licence_scan import find_licences, train
from tests.llm.documents import no_documents, odd_documents, prose

STATED = {
    "Licensed under the Apache License, Version 2.0.": "apache",
    "This library comes under the MIT License": "mit",
    "# This work is licensed under the GNU General Public License, version 2!": "gpl",
    "Text licensed under CC BY-NC 3.0": "creative-commons",
    "ALL RIGHTS RESERVED": "proprietary",
    f"{prose(1, 300)} released under the 2-clause BSD license {prose(2, 300)}".replace("\n", " "): "bsd",
    "Licensed under the Foobar Corporation Software License": "unknown",
}
ORDINARY = ["He forgot his driving licence at home", "The seats were reserved for the public", "Her new album was released in May"]


def test_statements_are_found_with_their_family(spark):
    texts = [f"{prose(k, 50)}\n{line}\n{prose(90 + k, 40)}" for k, line in enumerate([*STATED, *ORDINARY])]
    docs, all_texts = odd_documents(spark, [*texts, *[prose(200 + k, 300) for k in range(40)]])
    first = all_texts.index(texts[0])
    found = find_licences(docs, train(docs)).collect()
    by_line = {r.statement: r for r in found}
    assert {line: r.licence for line, r in by_line.items()} == STATED
    for k, line in enumerate(STATED):
        assert by_line[line].doc_id == first + k
        assert all_texts[first + k].split("\n")[by_line[line].paragraph] == line


WRAPPED = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    "of this software and associated documentation files",
    "bsd": "# Redistribution and use in source and binary forms, with or without\n"
    "# modification, are permitted provided that the following conditions are met:",
    "gpl": " * This program is free software: you can redistribute it and/or modify\n"
    " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation",
}


def test_wrapped_notices_have_their_family(spark):
    texts = [f"{prose(k, 50)}\n\n{notice}\n\n{prose(90 + k, 40)}" for k, notice in enumerate(WRAPPED.values())]
    docs, all_texts = odd_documents(spark, [*texts, *[prose(200 + k, 300) for k in range(40)]])
    first = all_texts.index(texts[0])
    found = [(r.doc_id - first, r.licence) for r in find_licences(docs, train(docs)).collect()]
    assert sorted(found) == list(enumerate(WRAPPED))


def test_no_documents(spark):
    model = train(no_documents(spark))
    assert find_licences(no_documents(spark), model).count() == 0
    odd, _ = odd_documents(spark)
    assert find_licences(odd, model).count() == 0
