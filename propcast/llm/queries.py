"""The training-data operators over the stored corpus tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propcast.llm import fingerprints, infill, language_model, languages, lexical, licenses, mixing, near_duplicates, passages, pieces, quality, toxicity, vector_search
from propcast.llm.labelled import labelled_sample
from propcast.llm.texts import fold

#: Labelled documents that each classifier learns from.
QUALITY_ROWS = 6_000
TOXICITY_ROWS = 20_000
#: Documents that give the attention model its first weights; it then learns from all.
FIRST_ROWS = 1_500

#: Texts that travel to Python at once; whole documents are long rows.
ROWS_PER_BATCH = 1_000
#: Bytes that travel at once; rows that carry the shingles of many other texts are much longer still.
BYTES_PER_BATCH = 8 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table.  Also sets the session's Arrow batches to a size that suits long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The 32k piece model in ``folder``, which defaults to TOKENIZER_DIR."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from six folds in seven."""
    docs, model = read(spark, data_dir, "documents"), piece_model()
    held_out = fold(F.col("doc_id"), 7) == 2
    chosen = docs.where(~held_out).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_ROWS)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text")
    registers, first = language_model.start(sample, model)
    learned = language_model.learn(docs.where(~held_out).select("text"), first, model)
    scored = language_model.score_texts(docs, ~held_out, registers, learned, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of four folds in five."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    weights = quality.fit(labelled_sample(docs, labels, "quality", ~held_out, QUALITY_ROWS))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with a half-replaced version and with the next document."""
    pairs = fingerprints.with_next_text(read(spark, data_dir, "documents"), "doc_id", "text")
    return pairs.select("doc_id", fingerprints.compare_edited(F.col("text"), F.col("next_text")).alias("f")).select("doc_id", "f.*")


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """The toxicity grammar's weights, learned from the labels of two folds in three."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return toxicity.fit(labelled_sample(docs, labels, "toxic", fold(F.col("doc_id"), 3) != 1, TOXICITY_ROWS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    score = toxicity.score(F.col("text"), toxicity_lexicon(spark, data_dir))
    scored = read(spark, data_dir, "documents").select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that whole documents are, and that whole lines of them name."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs agree to 80 percent; one of each group is kept."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle=2, share=0.8)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return passages.repeated_passages(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("v"))
    return vector_search.top_k(vectors, "vec_id", "v", F.col("vec_id") % 20 == 0, 20)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of all documents, with digests of their ids and of the text decoded again."""
    return pieces.with_digests(read(spark, data_dir, "documents"), "doc_id", "text", piece_model())


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text restored from it."""
    docs = read(spark, data_dir, "documents")
    cut = docs.select("doc_id", infill.rearranged(F.col("text"), infill.draws(F.col("doc_id"))).alias("f")).select("doc_id", "f.*")
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two folds in three."""
    docs, held_out = read(spark, data_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    model = languages.fit(docs.where(~held_out), "text", "lang", piece_model())
    found = docs.select("doc_id", held_out.alias("held_out"), languages.identify(F.col("text"), model).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.language").alias("lang_pred"), "f.score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical.top_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
