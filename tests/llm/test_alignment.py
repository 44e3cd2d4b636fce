"""Alignment of two vocabularies against plain loops over the libraries' own encoders."""

import os

import pytest
import sentencepiece
import tokenizers

from emporium.llm import alignment
from emporium.llm.queries import BYTE_LEVEL_FILE, VOCABULARY_FILE, default_pair
from tests.llm import brute

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def plain():
    """Encoders and token bytes read straight from the files."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARY_FILE))
    shown = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    signs = {c: b for b, c in shown.items()} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def bytes_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    encode_a = lambda text: a.encode(text, add_special_tokens=False).ids
    return encode_a, lambda i: bytes(signs[c] for c in a.id_to_token(i)), b.encode, bytes_b


def found(df):
    return {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in df.collect()}


ODD = ["<|endoftext|> and <s> </s> <unk>", "a▁b", "  two  spaces \n\n\t x ", "don't we'll I'M", "日本語 ünïcode ½²", " x\x85y\xa0z", "x" * 5000, " " * 3000 + "y"]


def test_equals_plain_alignment(spark, docs, pairs, none, plain):
    odd = [(1000 + i, t) for i, t in enumerate(ODD)]
    both = docs.select("doc_id", "text", "n_chars", "kept").withColumnRenamed("kept", "n_a").unionByName(
        spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True
    )
    want = brute.alignment(pairs + odd, *plain)
    assert found(alignment.alignment_scores(both, default_pair())) == want
    assert want[1001] == (0, 0, 0, 0, 0, 0, "")
    assert alignment.alignment_scores(none, default_pair()).count() == 0


def test_many_small_blocks(docs, pairs, plain, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 200)
    assert found(alignment.alignment_scores(docs.coalesce(1), default_pair())) == brute.alignment(pairs, *plain)


def test_repeated_rows_and_missing_ids_count_each_time(spark):
    rows = spark.createDataFrame([(None, "ab ab ab"), (1, "ab ab ab"), (1, "ab ab ab")], "doc_id long, text string")
    got = alignment.alignment_scores(rows, default_pair()).collect()
    assert len(got) == 3 and len({tuple(r)[1:] for r in got}) == 1
    assert got[0]["count_sum"] == got[0]["n_links"] ** 2 * 3


def test_documents_and_links_of_a_pair(spark):
    rows = spark.createDataFrame([(i, " ".join(["word"] * i)) for i in range(1, 12)], "doc_id long, text string")
    counts = alignment.link_counts(alignment.align(rows, default_pair())).collect()
    assert [(r["documents"], r["links"]) for r in counts] == [(11, sum(range(1, 12)))]


def test_long_white_space_is_split_like_short(plain):
    text = " a" + " " * 150_000 + "b" + "\n" * 120_000
    assert alignment.Aligner(default_pair()).encode_a(text) == plain[0](text)
