"""The alignment of two tokenizers against a plain comparison of all token pairs."""

import collections
import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: several scripts, byte pieces, strings of special tokens, white space runs and a character that B turns into a space.
TEXTS = ["The tokenizer's words, naïve ☃ and 日本語.", "The tokenizer's words", "<|endoftext|> and <s> are plain </s>", "  two  spaces\n\n\tand tabs ",
         "", None, "lower▁line", "x", " ", "antidisestablishmentarianism 12345678 " * 90, "The tokenizer's words", "ооо Привет, мир 🙂🙂"]


def byte_level():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_alignment(texts):
    one, other = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    one.encode_special_tokens = True
    of = byte_level()
    docs = []
    for text in texts:
        found = {"a": [], "b": [], "links": [], "groups": ""}
        docs.append(found)
        if not text:
            continue
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        bytes_a = [bytes(of[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            continue
        spans = lambda tokens: [(sum(map(len, tokens[:i])), sum(map(len, tokens[:i + 1]))) for i in range(len(tokens))]
        sa, sb = spans(bytes_a), spans(bytes_b)
        cuts = sorted({y for _, y in sa} & {y for _, y in sb})
        inside = lambda ids, s, lo, hi: ",".join(str(i) for i, (x, y) in zip(ids, s, strict=True) if lo <= x and y <= hi)
        found |= {"a": a, "b": b, "links": [(i, j) for i, (x, y) in zip(a, sa, strict=True) for j, (u, v) in zip(b, sb, strict=True) if x < v and u < y],
                  "groups": ";".join(f"{inside(a, sa, lo, hi)}|{inside(b, sb, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))}
    counts = collections.Counter(p for d in docs for p in set(d["links"]))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(len(d["a"]), len(d["b"]), d["groups"].count("|"), len(d["links"]), sum(counts[p] == best[p[0]] for p in d["links"]),
             sum(counts[p] for p in d["links"]), hashlib.sha256(d["groups"].encode()).hexdigest() if d["a"] else "") for d in docs]


@pytest.mark.parametrize("common", [1, 3, 1000])
def test_alignment_equals_a_plain_comparison(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.document_alignments(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain_alignment(TEXTS)


def test_an_empty_table_has_no_alignment(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.document_alignments(spark, str(tmp_path)).count() == 0
