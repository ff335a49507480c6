import os

from tokenizers import Tokenizer, decoders, models

from layercake.llm.token_counts import SPACE, Vocabulary, count_tokens, load_vocabulary
from tests.llm.documents import ODD, no_documents, odd_documents, prose


def unigram(vocabulary):
    """The same vocabulary in a full tokenizer, which builds every token."""
    pieces = [("<unk>", 0.0), *vocabulary.scores.items()]
    if vocabulary.byte_fallback:
        pieces += [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    made = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback))
    made.decoder = decoders.ByteFallback()
    return lambda text: len(made.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0


def test_counts_equal_those_of_a_full_tokenizer(spark):
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs, texts = odd_documents(spark, [prose(k, 200) for k in range(5)])
    full = unigram(vocabulary)
    rows = count_tokens(docs, vocabulary, into="n_tokens").collect()
    assert sorted(r.n_tokens for r in rows) == sorted(full(t or "") for t in texts)


def test_ties_and_unknown_characters():
    scores = {SPACE: -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0, f"a{SPACE}a": -2.5}
    for fallback in (True, False):
        vocabulary = Vocabulary(dict(scores), fallback)
        full = unigram(vocabulary)
        for text in ("ab", "abab", "aba ba", "a a a", "zz ab zéz", "é", "a a", *filter(None, ODD[:6])):
            assert vocabulary.count(text) == full(text), (fallback, text)


def test_no_documents(spark):
    assert count_tokens(no_documents(spark), Vocabulary({SPACE: -1.0})).count() == 0
