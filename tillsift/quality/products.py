"""Map product name variants to a canonical catalog name."""

import hashlib
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    inline,
    max_by,
    posexplode,
    struct,
    udf,
)

from tillsift.operators.joins import skew_join
from tillsift.sources.scratch import materialize


def product_catalog(lines: DataFrame) -> DataFrame:
    """Return each name variant with its `clean_name`, `catalog_name`, and variant and catalog line counts.

    A clean name is uppercased and NFC-normalized, with runs of spaces and semicolons collapsed to one space.
    It resolves to the clean name with the most lines among its whole-word prefixes, including itself. Ties go
    to the shortest. For example, `CABO 10; KIT` can resolve to `CABO 10`, but `CABO 101` cannot.
    """
    line_counts = (
        lines.dropna(subset="produto")
        .groupBy("produto")
        .agg(count("*").alias("line_count"))
    )
    variants = materialize(
        line_counts.select("*", inline(array(_normalize_name(col("produto")))))
    )
    variants = variants.withColumn("key", element_at("beginnings", -1))
    name_counts = variants.groupBy("key", "clean_name").agg(
        F.sum("line_count").alias("weight")
    )

    prefixes = variants.select("key", posexplode("beginnings").alias("words", "target"))
    candidates = skew_join(
        prefixes, name_counts.select(col("key").alias("target"), "weight"), "target"
    )
    best_match = max_by("target", struct("weight", -col("words"))).alias("target")
    resolved = materialize(
        skew_join(
            variants.drop("beginnings"),
            candidates.groupBy("key").agg(best_match),
            "key",
        )
    )

    # A canonical name always resolves to itself, so it is present in its own group.
    catalog = resolved.groupBy("target").agg(
        F.min("clean_name").alias("catalog_name"),
        F.sum("line_count").alias("catalog_lines"),
    )
    output_cols = [
        "produto",
        "clean_name",
        "catalog_name",
        "line_count",
        "catalog_lines",
    ]
    return skew_join(resolved, catalog, "target").select(output_cols)


def _normalize_name(raw_name: Column) -> Column:
    """Return the clean name and a hash of each whole-word prefix. Hashing keeps the cost linear in name length.

    Spark has no built-in Unicode normalization, so this runs as a Python UDF, once per distinct raw name.
    """

    def normalize_and_hash(text: str) -> tuple[str, list[str]]:
        words = [
            word
            for word in unicodedata.normalize("NFC", text.upper())
            .replace(";", " ")
            .split(" ")
            if word
        ]
        hasher, prefix_hashes = hashlib.sha256(), []
        for word in words or [""]:
            hasher.update(f"{word} ".encode())
            prefix_hashes.append(hasher.hexdigest())
        return " ".join(words), prefix_hashes

    return udf(
        normalize_and_hash, "clean_name string, beginnings array<string>", useArrow=True
    ).asNondeterministic()(raw_name)
