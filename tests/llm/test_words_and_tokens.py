"""The word kernel, token counts and SentencePiece encoding against plain versions and the tokenizers' own libraries."""

import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.merge_encoding import encoded, encoder
from vitrine.llm.token_counts import PieceCounter, token_counts
from vitrine.llm.words import word_blocks

ODD = ["", None, " ", "  two  spaces ", "a\n\nb\tc", "naïve 日本 🙂", "<|endoftext|> in<|endoftext|>side", "x" * 5000, "word " * 3000]
TEXTS = st.text(alphabet=st.sampled_from("abcthe ing.\n▁é日🙂<0x>"), max_size=40)


@given(st.lists(st.one_of(st.none(), TEXTS), max_size=8))
@settings(max_examples=200, deadline=None)
def test_words_are_those_of_a_plain_split(texts):
    found = []
    for words in word_blocks(pa.array(texts, pa.string()), block_bytes=30):
        spans = [bytes(words.data[i:j]) for i, j in zip(words.start, words.end, strict=True)]
        hashes = dict(zip(spans, words.hashes().tolist(), strict=True))
        assert len(set(hashes.values())) == len(hashes)
        found += [spans[i:j] for i, j in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    assert found == [(text or "").encode().lower().split() for text in texts]


def test_blocks_of_many_texts_stay_small():
    blocks = list(word_blocks(pa.array(["word " * 20_000] * 30)))
    assert sum(len(block.counts) for block in blocks) == 30
    assert max(len(block.data) for block in blocks) < 1_100_000


def test_only_white_space_ends_a_word():
    words = next(word_blocks(pa.array(["a\0b c", "\0", "a", "a\0"])))
    assert words.counts.tolist() == [2, 1, 1, 1] and len(set(words.hashes().tolist())) == 5


@given(TEXTS)
@settings(max_examples=500, deadline=None)
def test_pieces_equal_the_library(text):
    tool = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert tool.encode(text) == tool.model.encode(text)


def test_encoding_keeps_odd_rows(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD + ODD[:1])], "doc_id long, text string, pieces string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tool = encoder(model)
    got = {r.doc_id: (r.pieces, r.decoded) for r in encoded(docs, model).collect()}
    for k, text in enumerate(ODD + ODD[:1]):
        ids = tool.model.encode(text or "")
        assert got[k] == (ids, tool.model.decode(ids))
    assert encoded(docs.where("false"), model).count() == 0


def test_token_counts_equal_the_library(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = PieceCounter(path).tokenizer
    for row in token_counts(docs, path).collect():
        text = ODD[row.doc_id] or ""
        n = len(whole.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1024)
