"""Curated file lists from the archive listing, and run facets from file names.

A file belongs to the list of variable ``v`` when its base name starts with
``v_``, ends in ``.nc`` and it lies in a directory named ``v`` at any depth.
Exclude globs drop files unless a restore glob for that same list matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclim.functions.globs import base_name
from sparkclim.sources.listing import dropped_by_rules, rule_list

# Variable codes that get a file list.
LIST_VARIABLES = ["tas", "tasmax", "tasmin", "pr", "sfcWind", "sfcWindmax", "rsds", "hurs"]

# Run facets of the standard file-name scheme (9 tokens), in order.
STANDARD_FACETS = ["variable", "domain", "driving_model", "experiment", "member", "regional_model", "version",
                   "frequency", "dates"]
# The second scheme (11 tokens, second token 'own'): positions of the same facets.
OWN_FACETS = {"variable": 0, "label": 2, "driving_model": 3, "experiment": 4, "member": 5, "regional_model": 6,
              "version": 7, "domain": 8, "frequency": 9, "dates": 10}
FACET_COLUMNS = ["file_id", "scheme", "variable", "domain", "driving_model", "experiment", "member",
                 "regional_model", "version", "frequency", "start", "end"]


def discover_files(spark, root: str, name_glob: str = "*.nc") -> DataFrame:
    """List archive files under ``root`` at any depth as a listing table.

    Only the path, size and modification time are read (the file contents
    are pruned away), so listing a large archive is a metadata scan spread
    over the cluster. ``file_id`` is a stable hash of the path.
    """
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.regexp_replace(F.col("path"), "^file:", "").alias("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("listed_at"),
        )
    )
    return found.select(F.xxhash64("path").alias("file_id"), "path", "size_bytes", "listed_at")


def list_candidates(files: DataFrame) -> DataFrame:
    """(list, file_id, path) for files that qualify for a variable list."""
    base = base_name(F.col("path"))
    code = F.regexp_extract(base, r"^([^_/]+)_", 1)
    in_dir = F.concat(F.lit("/"), F.col("path")).contains(F.concat(F.lit("/"), code, F.lit("/")))
    return (
        files.select("file_id", "path", code.alias("list"), base.alias("base"))
        .filter(F.col("list").isin(LIST_VARIABLES) & F.col("base").endswith(".nc") & in_dir)
        .select("list", "file_id", "path")
    )


def build_file_lists(files: DataFrame, rules: DataFrame | list[dict]) -> DataFrame:
    """One row per distinct (list, path) that survives the listing rules."""
    cand = list_candidates(files)
    kept = cand.filter(~dropped_by_rules(F.col("path"), F.col("list"), rule_list(rules)))
    return kept.select("list", "path").distinct()


def file_list_counts(lists: DataFrame) -> DataFrame:
    """Files per list, 0 for a list without files."""
    spark = lists.sparkSession
    names = spark.createDataFrame([(v,) for v in LIST_VARIABLES], "list string")
    counts = lists.groupBy("list").agg(F.count_distinct("path").alias("n_files"))
    return names.join(counts, "list", "left").select("list", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"))


def write_file_lists(lists: DataFrame, folder: str) -> None:
    """Write one text file per list (folder ``list=<code>``), one path per
    line, sorted and distinct. Each list is written by one task."""
    (
        lists.distinct()
        .repartition("list")
        .sortWithinPartitions("list", "path")
        .select("list", F.col("path").alias("value"))
        .write.mode("overwrite")
        .partitionBy("list")
        .text(folder)
    )


def manifest_facets(files: DataFrame) -> DataFrame:
    """Run facets parsed from each file's base name, for the two schemes."""
    base = base_name(F.col("path"))
    stem = F.regexp_replace(base, r"\.nc$", "")
    tok = F.split(stem, "_")
    df = files.filter(base.endswith(".nc")).select("file_id", tok.alias("tok"))
    n = F.size("tok")

    def token(i: int):
        return F.try_element_at(F.col("tok"), F.lit(i + 1))

    own = (n == 11) & (F.coalesce(token(1), F.lit("")) == "own")
    std = n == 9

    def pick(facet: str):
        return F.when(std, token(STANDARD_FACETS.index(facet))).when(own, token(OWN_FACETS[facet]))

    dates = F.split(pick("dates"), "-")
    return df.filter(std | own).select(
        "file_id",
        F.when(std, F.lit("standard")).otherwise(F.lit("own")).alias("scheme"),
        *[pick(f).alias(f) for f in STANDARD_FACETS if f != "dates"],
        F.try_element_at(dates, F.lit(1)).alias("start"),
        F.try_element_at(dates, F.lit(2)).alias("end"),
    ).select(*FACET_COLUMNS)
