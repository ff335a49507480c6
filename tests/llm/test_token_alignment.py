import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from layercake.llm import token_alignment as t
from layercake.llm.packing import read_definition
from tests.llm.documents import no_documents, odd_documents, prose

SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE = {chr(b): b for b in SHOWN} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in SHOWN)}


def spans(tokens):
    at, found = 0, []
    for i, piece in tokens:
        found.append((i, at, at + len(piece)))
        at += len(piece)
    return found


class Plain:
    """The same results, byte range by byte range."""

    def __init__(self):
        folder = os.environ["TOKENIZER_DIR"]
        self.a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def align(self, text):
        if not text:
            return [], [], [], []
        a = [(i, bytes(BYTE[c] for c in self.a.id_to_token(i))) for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        names = [(i, self.b.id_to_piece(i)) for i in self.b.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names]
        if any(b"".join(p for _, p in side) != (" " + text).encode() for side in (a, b)):
            return [], [], [], []
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = []
        for start, end in zip([0, *common], common):
            groups.append([[i for i, s, e in side if start <= s and e <= end] for side in (a, b)])
        return a, b, links, groups


def expected(texts):
    plain = Plain()
    found = [plain.align(text) for text in texts]
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    for a, b, links, groups in found:
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (
            len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(shown.encode()).hexdigest() if shown else "", shown,
        )


@pytest.mark.parametrize("chunk", [t.CHUNK_LINKS, 50])
def test_equal_to_comparing_all_byte_ranges(spark, monkeypatch, chunk):
    monkeypatch.setattr(t, "CHUNK_LINKS", chunk)
    odd = ["a ▁ b", "<s> x </s> <0x41>", "a\x00b\r\n\tc", "   many   spaces   ", "Größe naïve \U0001f469‍\U0001f469 ́", "x" * 300]
    docs, texts = odd_documents(spark, [prose(k, 20 + k) for k in range(30)] + odd)
    found = t.align(docs.repartition(3), read_definition(), t.read_model(), with_groups=True)
    rows = [tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")) for r in found.collect()]
    assert sorted(rows) == sorted(expected(texts))
    assert sum(not r[0] for r in rows) == 5  # null and empty, twice, and the text with the space sign


def test_no_documents_and_columns(spark, odd_root):
    assert t.align(no_documents(spark), read_definition(), t.read_model()).count() == 0
    found = t.document_alignment(spark, odd_root)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert found.count() == spark.read.parquet(f"{odd_root}/documents.parquet").count()
