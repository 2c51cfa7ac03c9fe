"""Locate corruption in replicas of WARC archives using Merkle trees.

Each replica has one tree, with the records at the lowest level. A leaf hashes, in order, the
records that start in one byte range of a file. Inner nodes hash adjacent ranges up to the file
level, and files are bucketed by a hash of their name and hashed up to the replica's root. Fanout
is bounded, so files of any size are supported. The audit compares the roots and descends only
into nodes that differ between replicas.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
)

from riskframe.llm.warc import compute_record_digests
from riskframe.operators.columns import union_with_source_name
from riskframe.sources.workspace import materialize

RANGE_BYTES = 1 << 16
FANOUT = 32
MAX_BROADCAST_NODES = 100_000

NODE_KEY = ["file", "position"]
PARENT_KEY = ["parent_file", "parent_position"]


def read_replicas(
    spark: SparkSession, folders: Mapping[str, str], whole_files: bool = False
) -> DataFrame:
    """Load the ``*.warc`` and ``*.warc.gz`` files in each replica's folder for `audit_replicas`.

    Files are identified by their path relative to the folder. By default Spark only lists them, and
    tasks stream them through Arrow's file systems. Set ``whole_files`` for storage that only Spark
    can read; each file must then fit in a task's memory.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    source = col("content") if whole_files else col("_metadata.file_path").alias("uri")

    def list_files(folder: str) -> DataFrame:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        base_path = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toString()
        )
        relative_path = substr("path", lit(len(base_path.rstrip("/")) + 2))
        return reader.load(folder).select(relative_path.alias("file"), source)

    return union_with_source_name(
        {replica: list_files(folder) for replica, folder in folders.items()}, "replica"
    )


def _tree_height(n_nodes: int, fanout: int) -> int:
    """Return the number of levels needed to reduce ``n_nodes`` to a single root."""
    return next(height for height in range(64) if fanout**height >= n_nodes)


def build_merkle_trees(
    records: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT
) -> list[DataFrame]:
    """Build each replica's tree from `compute_record_digests` output; return levels, roots first.

    Each node has a ``replica``, a `NODE_KEY`, a ``digest`` and, except for roots, a `PARENT_KEY`.
    """
    if fanout < 2:
        raise ValueError("The fanout must be at least 2.")
    nodes = materialize(records.withColumnRenamed("offset", "position"))
    max_offset, n_files = nodes.selectExpr(
        "max(position)", "count(DISTINCT file)"
    ).first()
    file_height = _tree_height((max_offset or 0) // range_bytes + 1, fanout)
    folder_height = max(_tree_height(n_files, fanout) - 1, 0)
    parent_key_exprs = [
        ("file", f"position div {range_bytes}"),
        *[("file", f"position div {fanout}")] * file_height,
        ("''", f"pmod(xxhash64(file), {fanout**folder_height})"),
        *[("''", f"position div {fanout}")] * folder_height,
    ]
    children = sort_array(collect_set(struct(*NODE_KEY, "digest")))
    digest = unhex(sha2(to_json(children), 256)).alias("digest")
    levels = []
    for key_exprs in parent_key_exprs:
        level = nodes.withColumns(dict(zip(PARENT_KEY, map(expr, key_exprs))))
        levels.append(level)
        nodes = materialize(
            level.groupBy("replica", *PARENT_KEY)
            .agg(digest)
            .toDF("replica", *NODE_KEY, "digest")
        )
    return [nodes, *reversed(levels)]


def _find_mismatched_nodes(
    nodes: DataFrame, replicas: Sequence[str], copy_struct: Column
) -> DataFrame:
    """Return nodes that differ between replicas, collecting ``copy_struct`` into ``copies``."""
    copies_df = nodes.groupBy(*NODE_KEY).agg(
        sort_array(collect_set(copy_struct)).alias("copies")
    )
    return copies_df.filter(
        f"size(copies) != {len(replicas)} OR size(array_distinct(copies.digest)) > 1"
    )


def find_suspect_records(
    levels: Sequence[DataFrame], replicas: Sequence[str]
) -> DataFrame:
    """Traverse the trees level by level and return the records under mismatched leaves."""
    frontier = levels[0]
    for level in levels[1:]:
        mismatched = _find_mismatched_nodes(
            frontier, replicas, struct("replica", "digest")
        )
        parents = materialize(mismatched.select(*NODE_KEY).toDF(*PARENT_KEY))
        n_parents = parents.count()
        if not n_parents:
            return levels[-1].limit(0)
        if n_parents <= MAX_BROADCAST_NODES:
            parents = broadcast(parents)
        frontier = level.join(parents, PARENT_KEY, "left_semi")
    return frontier


def audit_replicas(
    archives: DataFrame,
    replicas: Sequence[str],
    range_bytes: int = RANGE_BYTES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Return one row per replica and record offset where that replica differs from the others.

    ``archives`` must have the columns that `compute_record_digests` expects; rows with an unlisted
    or null replica are ignored. The expected record at each offset, or its absence, is decided by a
    strict majority of ``replicas``. ``status`` is ``corrupt``, ``missing`` or ``unexpected``
    relative to that majority, or ``disputed`` for every replica if there is none. ``repair_from``
    names a replica with the expected record. Inserted or deleted bytes shift all later records in
    a file, which are then reported as missing at their old offsets and unexpected at the new ones.

    Duplicate rows have no effect. Identical replicas or empty input give an empty result.
    """
    records = compute_record_digests(archives.filter(col("replica").isin(*replicas)))
    suspect_records = find_suspect_records(
        build_merkle_trees(records, range_bytes, fanout), replicas
    )
    copy_struct = struct(
        "replica", "digest", "length", "record_id", "target_uri", "well_formed"
    )
    majority_threshold = len(replicas) / 2
    votes_sql = "size(filter(copies, other -> other.digest = copy.digest))"
    comparison_df = (
        _find_mismatched_nodes(suspect_records, replicas, copy_struct)
        .withColumn(
            "agreed",
            expr(f"get(filter(copies, copy -> {votes_sql} > {majority_threshold}), 0)"),
        )
        .withColumn("replica", explode(lit(list(replicas))))
        .withColumn(
            "own", explode_outer(expr("filter(copies, copy -> copy.replica = replica)"))
        )
    )
    status_sql = f"""CASE
        WHEN agreed IS NULL AND size(copies) >= {majority_threshold} THEN 'disputed'
        WHEN agreed.digest <=> own.digest THEN NULL
        WHEN agreed IS NULL THEN 'unexpected'
        WHEN own IS NULL THEN 'missing'
        ELSE 'corrupt' END"""
    return comparison_df.selectExpr(
        "replica",
        "file",
        "position AS offset",
        "coalesce(own.length, agreed.length) AS length",
        f"{status_sql} AS status",
        "coalesce(agreed.record_id, own.record_id) AS record_id",
        "coalesce(agreed.target_uri, own.target_uri) AS target_uri",
        "own.well_formed",
        "lower(hex(own.digest)) AS found_sha256",
        "lower(hex(agreed.digest)) AS expected_sha256",
        "agreed.replica AS repair_from",
    ).filter("status IS NOT NULL")
