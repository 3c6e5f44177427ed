"""Corpus jobs: each takes (spark, source_dir) and runs over whole tables.

``source_dir`` holds one Parquet dataset per table: ``documents``,
``benchmark``, ``labels``, ``conversations`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import chat, decontaminate, fill_middle, jaccard_join, line_dedup, mixing, odd_sketch, passages, quality, topk, toxicity


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document inside a ten-word window of a benchmark item."""
    found = decontaminate.find_contamination(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), window=10
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["past"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by 85 % equal four-word shingles, with their component."""
    return jaccard_join.similarity_groups(_table(spark, source_dir, "documents"), shingle_words=4, threshold=0.85)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mix = mixing.mix_sources(_table(spark, source_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels is held out of training."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.train_on_labels(docs, _table(spark, source_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of fifty words and more that documents share, small changes allowed."""
    return passages.shared_passages(_table(spark, source_dir, "documents"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations of ``conv_id``, ``turn``, ``role`` and ``text`` and read them back.

    Digests of the turns and of the text under the loss mask show that nothing
    was lost or added on the way.
    """
    typed = messages.select("conv_id", "turn", "role", F.array(chat.text_part(F.col("text"))).alias("parts"))
    made = chat.format_conversations(typed)
    made = made.select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the documents labelled good."""
    trusted = _table(spark, source_dir, "labels").where("quality = 1")
    return quality.classify_quality(_table(spark, source_dir, "documents"), trusted)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier document has."""
    return line_dedup.remove_repeated_lines(_table(spark, source_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others.

    Components are rounded down to 1/256, which makes scores exact integers.
    """
    vectors = _table(spark, source_dir, "embeddings").where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select("vec_id", whole.alias("vector"))
    return topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def fill_in_middle_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with
    digests of the rearranged text and of the text read back from it."""
    pieces = fill_middle.fill_in_middle(_table(spark, source_dir, "documents"), seed=7, percent=100, suffix_first=50)
    return fill_middle.digest_round_trip(pieces).withColumnRenamed("n_units", "n")


def minhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by 85 % equal three-word shingles, found by MinHash, and which one of each group stays."""
    return odd_sketch.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, threshold=0.85)
