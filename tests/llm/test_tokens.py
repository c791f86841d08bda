"""Token operators against the libraries whose results they must give."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardmill.llm import bpe, token_counts, token_files
from cardmill.llm.storage import new_folder

# made up: control strings, odd white space, many scripts, runs and repeated rows
TEXTS = ["", None, "aaaaaaa aaaa  aa a", "Don't STOP I'll", "x<|endoftext|>y  <|startoftext|> ", "ΑΣΣ İstanbul ß 中文字 👩‍👩‍👧", "a b\x1c\n c", "  \n\n\t",
         " x", "▁x  ▁", "a" + " " * 33 + "b\n  c", "a" * 3000, "Same text.", "Same text.", "1234.5e7 ½²  ,,'s"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"own {i}") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_encode_and_decode_like_the_library(docs):
    file = path("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, file), file).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert rows[i].n_tokens == f"own {i}"


def test_count_every_prefix_like_the_library(docs):
    file = path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    limit = 3
    counted = token_counts.prefix_counts(token_counts.count_tokens(docs, file, limit), file)
    for r in counted.collect():
        text = TEXTS[r.doc_id] or ""
        prefixes = [len(library.encode(text[:k])) for k in range(1, min(len(text), 200) + 1)]
        assert r.prefix_tokens[:200] == prefixes
        assert r.n_tokens == len(library.encode(text)) and r.over_limit == (r.n_tokens > limit)
        assert r.n_bytes == len(text.encode())
        assert r.fitting_chars == max([k for k, n in enumerate(prefixes, 1) if n <= limit], default=0)


def test_token_files_read_back_in_order(spark, docs):
    file = path("byte_bpe_50k.json")
    library, folder = Tokenizer.from_file(file), new_folder(spark, "files")
    token_files.write_token_files(docs, folder, file, end_id=0)
    start = 0
    rows = token_files.read_token_files(spark, folder).withColumn("crc", F.crc32("token_ids")).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for r, text in zip(rows, TEXTS, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.crc) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, docs):
    folder = new_folder(spark, "files")
    token_files.write_token_files(docs.limit(0), folder, path("byte_bpe_50k.json"), end_id=0)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert bpe.encode(docs.limit(0), path("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("values", [[], [7], [0] * 1024, [2**32 - 1, 0], list(range(3000)), [5] * 2000 + [2**31] + [6] * 100])
def test_pack_round_trip(values):
    assert token_files.unpack(token_files.pack(np.array(values, np.uint32))).tolist() == values
