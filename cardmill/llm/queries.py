"""Corpus jobs over a folder of tables, one function for each result.

Each takes the session and the folder that holds the Parquet tables. Tokenizer files
are looked up in the folder that ``TOKENIZER_DIR`` names on every node.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm import bpe, chat, leaks, line_templates, near_copies, nearest, page_text, repeats, resampling, token_counts, token_files, toxicity, whitening
from cardmill.llm.storage import new_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = bpe.decode(bpe.encode(table(spark, root, "documents").select("doc_id", "text"), path).drop("text"), path)
    return docs.select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Exact token count of each document, and how much of it fits in a context of ``limit``."""
    docs = token_counts.count_tokens(table(spark, root, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"), limit)
    return docs.select("doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list what the files hold for each."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors by inner product for every hundredth vector."""
    rows = nearest.whole_vectors(table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding", 1024)
    found = nearest.top_k(rows.where("vec_id % 100 = 0"), rows, k, key="vec_id", vector="embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and digest what reads back from the result."""
    chats = chat.read_chats(chat.format_chats(turns.withColumn("parts", chat.text_part(F.col("text")))))
    loss = F.array_join("loss_texts", "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), "UTF-8"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(F.encode(loss, "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document, and whether it is the one to keep."""
    return near_copies.near_copies(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside a held-out fifth."""
    docs, held_out = table(spark, root, "documents").select("doc_id", "text"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = toxicity.learn(docs, table(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, examples).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(table(spark, root, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that training documents contain."""
    return leaks.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words are like those of the benchmark."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    gains = resampling.bucket_gains(docs, table(spark, root, "benchmark"))
    return resampling.draw(resampling.weigh(docs, gains).drop("text"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every whole vector on the four leading components of the covariance, scaled to variance one."""
    rows = whitening.even(nearest.whole_vectors(table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding", 256), "embedding")
    fitted = whitening.fit(rows, "embedding", components=4)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = whitening.whiten(rows, fitted, vector="embedding")
    return found.select("vec_id", "component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(fitted.identity_error).alias("identity_error"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    docs = repeats.drop_repeats(table(spark, root, "documents").select("doc_id", "text"), 200)
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
