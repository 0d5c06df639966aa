"""Token files and sentence pieces against the tokenizers' own libraries, and round trips."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import queries, sentencepieces, tokenfile
from barloom.llm.vocabulary import WordIds

from .texts import SCHEMA, corpus, frame


def tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD = ["", " ", "a  b", "tail ", "x\n y", "a \n\n b", "<|endoftext|> x", "it's we'll 12 34", "q b 　",
       "日本 é, ß. 🎉🎉", "a.b c,d!'s", "\t\tx", "aaaaaaaaaaaaaaaaaaaaaa", "▁ x ▁"]


def test_token_files(spark, tmp_path):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    rows = [r for r in corpus() if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values()) + [(900 + i, t, *rows[0][2:]) for i, t in enumerate(ODD)]
    with open(path, encoding="utf-8") as file:
        tokenfile.write_ids(frame(spark, rows), str(tmp_path / "ids"), file.read(), 2)
    got = tokenfile.read_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    rows.sort()
    model, start = Tokenizer.from_file(path), 0
    for row, have in zip(rows, got, strict=True):
        want = model.encode(row[1] or "", add_special_tokens=False).ids + [2]
        assert (have.doc_id, have.start) == (row[0], start)
        assert np.frombuffer(have.ids, "<u4").tolist() == want
        start += len(want)


def test_token_files_of_nothing(spark, tmp_path):
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenfile.write_ids(spark.createDataFrame([], SCHEMA), str(tmp_path / "ids"), file.read(), 2)
    assert tokenfile.read_ids(spark, str(tmp_path / "ids")).count() == 0


def test_code_lengths():
    """As short as Huffman's code where the limit allows it; never beyond the limit."""
    counts = np.array([1, 1, 2, 4, 8, 16, 32, 64])
    assert tokenfile.code_lengths(counts, 18).tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    limited = tokenfile.code_lengths(counts, 4)
    assert limited.max() == 4 and (2.0 ** -limited).sum() == 1
    assert tokenfile.code_lengths(np.array([5]), 4).tolist() == [1]


def test_sentence_pieces(spark):
    import sentencepiece
    path = tokenizer("piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    rows = corpus() + [(900 + i, t, "en", "s", 1, 1, "x") for i, t in enumerate(ODD)]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sentencepieces.decode(sentencepieces.encode(frame(spark, rows), model), model).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.piece_ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ")
    assert sentencepieces.encode(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_sentence_pieces_are_decoded_apart(spark, tmp_path):
    """Encoding and decoding never hold their Python processes at once; texts are told apart."""
    path = tokenizer("piece_bpe_32k.model")
    rows = [(i, t, "en", "s", 1, 1, "x") for i, t in enumerate([*ODD, None])]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.sentence_pieces(spark, str(tmp_path), path)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [r.restored for r in found.collect()] == [True] * len(rows)


def test_unigram_pieces():
    """The best sum of scores over all ways to cut a word, by trying them all."""
    words = ["<unk>", "▁", "a", "b", "ab", "ba", "aba", "▁a", "bb"]
    scores = [0.0, -2.0, -3.1, -3.3, -4.0, -4.2, -6.5, -4.4, -7.0]
    pieces = sentencepieces.Pieces(words, scores, [2] + [1] * 8, merges=False)
    of, store = dict(zip(words, scores)), WordIds(pieces.encode_words)
    for text in map("".join, itertools.product("ab", repeat=6)):
        full, best = "▁" + text, -np.inf
        for cuts in itertools.product([0, 1], repeat=len(full) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(full)]
            best = max(best, sum(of.get(full[i:j], -np.inf) for i, j in zip(at, at[1:])))
        (ids, _), = pieces.encode(pa.array([text]), store)
        assert "".join(words[i] for i in ids) == full
        assert abs(sum(scores[i] for i in ids) - best) < 1e-9


def test_sentence_pieces_come_by_the_megabyte():
    """Large batches are encoded in parts, and a store that is full starts anew."""
    model = sentencepieces.Pieces(["<unk>", "▁", "a", "b"], [0.0, -1.0, -2.0, -3.0], [2, 1, 1, 1], False)
    texts = pa.array(["a" * 1000, "b" * 1000] * 1500)
    found = [list(model.encode(texts, WordIds(model.encode_words, most))) for most in (2, 1000)]
    assert len(found[0]) == len(found[1]) >= 3
    for blocks in found:
        assert np.array_equal(np.concatenate([ids for ids, _ in blocks]), np.tile([1] + [2] * 1000 + [1] + [3] * 1000, 1500))
