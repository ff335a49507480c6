import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from layercake.llm.packing import pack, read_definition
from tests.llm.documents import no_documents, odd_documents, prose


def test_sequences_give_back_every_document(spark):
    docs, texts = odd_documents(spark, [prose(k, 40 * k) for k in range(1, 30)] + ["a   b   c", "end ", "x \n y", " " * 3000 + "\n" * 3000 + "a", " " * 300_000])
    rows = pack(docs.repartition(4), read_definition(), size=256, open_windows=3).collect()
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    full.encode_special_tokens = True
    expected = {}
    for k, text in enumerate(texts[:-2]):
        expected[k] = [*full.encode(text or "", add_special_tokens=False).ids, 0]
    repeated = {3}
    for k, ids in expected.items():
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        joined = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert sorted(joined) == sorted(ids * 3) if k in repeated else joined == ids
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)
        if k not in repeated:
            assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *[p[1] for p in places]])[:-1].tolist()
        assert sum(p[1] for p in places) <= 256
    used = sum(map(len, expected.values())) / 256
    assert len(sequences) <= 1.15 * used + 2


def test_no_documents(spark):
    assert pack(no_documents(spark), read_definition()).count() == 0
