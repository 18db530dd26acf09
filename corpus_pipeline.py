"""From a document table to packed training sequences, in five stages.

Each stage takes the documents that the stage before it left, and returns documents of the same columns;
the last one returns the packed sequences' pieces. Between stages the documents are written as Parquet.
doc_id must be unique and not null where a stage starts that compares documents. Other columns go along
unchanged, whatever their names, but for ``n_chars``, which follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import mixing, packing, quality_model, similarity_join, substring_dedup
from lotline.llm.tables import store, table
from lotline.llm.tokens import vocabulary_path


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the texts of (doc_id, text), and the length where the table has one."""
    changed = docs.drop("text").join(texts, "doc_id")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def reject_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely poor than sound, as the folder's labelled documents show it.

    Null and empty texts are judged by the share of poor documents alone. Without labels all documents stay.
    """
    rated = quality_model.ratings_from_labels(table(spark, folder, "labels"))
    model = quality_model.fit_quality(table(spark, folder, "documents"), rated)
    poor = quality_model.grade_documents(docs, model).filter(F.col("at_least")[0] < quality_model.KEEP_FROM)
    return docs.join(poor.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles.

    Documents without words are in no group and stay.
    """
    others = similarity_join.join_similar(docs).filter("component_id <> doc_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every passage of 50 bytes or more that an earlier document holds; drop texts with nothing left.

    Cuts at bytes may split a character; what is left of it goes too. Texts that were empty stay, and null
    ones become empty.
    """
    kept = substring_dedup.remove_repeats(docs, as_text=True)
    cut = kept.filter("n_removed = 0 or kept <> ''").select("doc_id", F.col("kept").alias("text"))
    return _with_text(docs, cut)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document that the mix takes more than once is there as often; one in which a source's budget ends
    stays whole. A document without words adds nothing to a mix and is left out.
    """
    sized = mixing.size_documents(docs)
    taken = mixing.mix_sources(sized, mixing.source_targets(mixing.source_sizes(sized))).filter("taken > 0")
    times = taken.select("doc_id", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    return docs.join(times.select("doc_id"), "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into full token sequences of several lengths; an empty one is its end token alone."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", reject_poor_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result stored before the next one."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), "corpus_" + name.replace(" ", "_"))
    return docs
