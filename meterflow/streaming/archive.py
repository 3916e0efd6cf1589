"""Landing every live message as JSON Lines files.

Each record becomes one JSON line holding its offset, partition, receive time, key
and value. Key and value are bytes and are written base64-encoded, so every message
comes back byte for byte: corrupt ones, invalid UTF-8 and values with line breaks
included, unknown fields kept, nothing parsed or reordered.

Files count once a list names them. Every micro-batch writes its files under new names and
then commits the list of them under its batch number, so a restart at any point lands every
record exactly once; every batch is written in full, a partial one included.

Small files are merged into large ones, followed by a list of all files now in use up to a
batch. Readers take the newest such list and the batches after it, so every record is in
exactly one of the files they read, whenever they start and wherever a merge stops. The
stream can go on writing. Names and sizes of files stay in these lists, which tasks read:
there may be millions of files.
"""

from __future__ import annotations

import heapq
import time
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.schema import TOPIC_SCHEMA
from meterflow.sources.topic import TOPIC_COLUMNS
from meterflow.streaming import snapshots
from meterflow.workspace import path_exists

#: Receive times are kept to the microsecond.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: The usual size of a file system's blocks.
BLOCK_BYTES = 128 * 1024 * 1024
#: Bytes that a task reads at a time.
READ_BYTES = 1 << 22

#: A file, the task that wrote it, and the bytes which that task had written before.
_WRITTEN = "file string, writer string, start long, bytes long"
#: A list made by a merge also says up to which batch it holds all files.
_LISTED = _WRITTEN + ", last_batch long"


def archive_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    records_per_file: int = 20,
    trigger: dict | None = None,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Append the topic stream to JSON Lines files of at most ``records_per_file``.

    ``path`` must be visible to all executors. ``parallelism`` spreads each batch over that
    many writers, for sources that arrive in fewer partitions than there are cores.
    """
    _refuse_sink_log(stream.sparkSession, path)
    records = stream.select(*TOPIC_COLUMNS)
    if parallelism:
        records = records.repartition(parallelism)

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not snapshots.is_committed(spark, snapshots.snapshot_path(_landed(path), batch_id)):
            snapshots.write_snapshot(_write_files(batch, path, records_per_file), _landed(path), batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _landed(path: str) -> str:
    return f"{path}/_lists/landed"


def _merges(path: str) -> str:
    return f"{path}/_lists/merged"


def _refuse_sink_log(spark: SparkSession, path: str) -> None:
    """Archives of Spark's own file sink have another list of files; their records must not
    be passed over in silence."""
    if path_exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(f"{path} was written by Spark's file sink: read it with spark.read.json, archive to a new folder")


def _write_files(records: DataFrame, path: str, records_per_file: int) -> DataFrame:
    """Write the records when the result, the list of their files, is computed."""
    files, folder = FileSystem.from_uri(path)
    files.create_dir(folder, recursive=True)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = FileSystem.from_uri(path)
        writer, start, written = uuid.uuid4().hex, 0, []
        lines = (line for batch in batches for line in batch["line"])
        for number, first in enumerate(lines):
            text = "\n".join([first, *islice(lines, records_per_file - 1), ""]).encode()
            name = f"part-{writer}-{number:06}.json"
            with files.open_output_stream(f"{folder}/{name}") as out:
                out.write(text)
            written.append((name, writer, start, len(text)))
            start += len(text)
            if len(written) == 10_000:
                yield pd.DataFrame(written, columns=["file", "writer", "start", "bytes"])
                written = []
        if written:
            yield pd.DataFrame(written, columns=["file", "writer", "start", "bytes"])

    line = F.to_json(F.struct(*TOPIC_COLUMNS), {"timestampFormat": TIME_FORMAT})
    return records.select(line.alias("line")).mapInPandas(write, _WRITTEN)


def _files(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The files that hold the archive's records now, and the last batch among them."""
    _refuse_sink_log(spark, path)
    merged = snapshots.latest_before(spark, _merges(path))
    last = -1 if merged is None else spark.read.schema(_LISTED).parquet(merged).first()["last_batch"]
    batches = [i for i in snapshots.committed_ids(spark, _landed(path)) if i > last]
    lists = [snapshots.snapshot_path(_landed(path), i) for i in batches] + ([merged] if merged else [])
    if not lists:
        return spark.createDataFrame([], _WRITTEN), last
    return spark.read.schema(_WRITTEN).parquet(*lists), max([last, *batches])


def archive_files(spark: SparkSession, path: str) -> list[str]:
    """The files that hold the archive's records now, relative to ``path``."""
    return sorted(r["file"] for r in _files(spark, path)[0].select("file").collect())


def read_archive(spark: SparkSession, path: str, file_column: str | None = None) -> DataFrame:
    """The archived records, with key and value decoded back to bytes.

    Only committed files are seen, and merged ones in place of those they replace.
    ``file_column`` adds the name of each record's file.
    """
    files, _ = _files(spark, path)
    size = files.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // BLOCK_BYTES))

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, lines, held = [], [], 0
        for name, block in _blocks(path, batches):
            found = block.split(b"\n")[:-1]
            names += [name.rsplit("/", 1)[-1]] * len(found)
            lines += found
            held += len(block)
            if held >= READ_BYTES:
                yield pd.DataFrame({"file": names, "line": lines})
                names, lines, held = [], [], 0
        if lines:
            yield pd.DataFrame({"file": names, "line": lines})

    lines = files.select("file", "bytes").repartition(tasks).mapInPandas(read, "file string, line binary")
    record = F.from_json(F.col("line").cast("string"), TOPIC_SCHEMA, {"timestampFormat": TIME_FORMAT})
    records = lines.select("file", record.alias("record"))
    named = [F.col("file").alias(file_column)] if file_column else []
    return records.select(*[F.col(f"record.{c}").alias(c) for c in TOPIC_COLUMNS], *named)


def _blocks(path: str, batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """The contents of files (file, bytes), in blocks of whole lines."""
    files, folder = FileSystem.from_uri(path)
    for batch in batches:
        for name, size in zip(batch["file"], batch["bytes"]):
            with files.open_input_stream(f"{folder}/{name}") as source:
                rest = b""
                while block := source.read(min(size, READ_BYTES)):
                    end = block.rfind(b"\n") + 1
                    if end:
                        yield name, rest + block[:end]
                        rest = b""
                    rest += block[end:]


def group_files(sizes: dict[str, int], limit: int) -> list[list[str]]:
    """Groups of files of at most ``limit`` bytes, no two of which would fit into one.

    From the largest on, each file joins the smallest group. A group is begun only when that
    one is too full, and then so are all others. A file above the limit stays alone.
    """
    groups: list[list[str]] = []
    smallest: list[tuple[int, int]] = []
    for file, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        if smallest and smallest[0][0] + size <= limit:
            total, number = smallest[0]
            groups[number].append(file)
            heapq.heapreplace(smallest, (total + size, number))
        else:
            heapq.heappush(smallest, (size, len(groups)))
            groups.append([file])
    return groups


def merge_files(spark: SparkSession, path: str, limit: int = BLOCK_BYTES) -> list[str]:
    """Merge the archive's files until no two would fit into ``limit`` bytes.

    Returns the files, relative to ``path``, that readers starting now no longer use. They
    stay, for earlier readers may still need them. A merge that was stopped has changed
    nothing and can be run again; run one at a time.
    """
    replaced = merge(spark, path, limit)
    return [] if replaced is None else [r["file"] for r in replaced.collect()]


def merge(spark: SparkSession, path: str, limit: int = BLOCK_BYTES) -> DataFrame | None:
    """Like :func:`merge_files`, with the replaced files as a table (None: nothing to merge)."""
    files, last = _files(spark, path)
    # Small files that a task wrote one after the other stay together, so that only one row
    # for many files is grouped here. A bundle of them is far below the limit.
    part = max(limit // 16, 1)
    piece = F.when(F.col("bytes") > part, -1 - F.col("start")).otherwise(F.floor(F.col("start") / part))
    files = files.withColumn("bundle", F.concat_ws(" ", "writer", piece))
    bundles = files.groupBy("bundle").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("files")).collect()
    count = {r["bundle"]: r["files"] for r in bundles}
    groups = group_files({r["bundle"]: r["bytes"] for r in bundles}, limit)
    groups = [group for group in groups if sum(count[bundle] for bundle in group) > 1]
    if not groups:
        return None
    places = [(bundle, place) for place, group in enumerate(groups) for bundle in group]
    places = F.broadcast(spark.createDataFrame(places, "bundle string, place int"))
    joined = files.join(places, "bundle").select("file", "bytes", "place")

    target, folder = FileSystem.from_uri(path)
    target.create_dir(f"{folder}/_merged", recursive=True)

    def join(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = _blocks(path, batches)
        first = next(blocks, None)
        if first is None:
            return
        target, folder = FileSystem.from_uri(path)
        writer = uuid.uuid4().hex
        name = f"_merged/{writer}.json"
        with target.open_output_stream(f"{folder}/{name}") as out:
            out.write(first[1])
            for _, block in blocks:
                out.write(block)
            size = out.tell()
        yield pd.DataFrame({"file": [name], "writer": [writer], "start": [0], "bytes": [size]})

    # One task for each merged file; only names are moved between tasks.
    written = joined.repartitionById(len(groups), "place").mapInPandas(join, _WRITTEN).collect()
    kept = files.join(places, "bundle", "left_anti").drop("bundle")
    listed = kept.unionByName(spark.createDataFrame(written, _WRITTEN)).withColumn("last_batch", F.lit(last).cast("long"))
    newest = max(snapshots.committed_ids(spark, _merges(path)), default=0)
    snapshots.write_snapshot(listed, _merges(path), max(newest + 1, time.time_ns() // 1_000_000))
    return joined.select("file")


def remove_files(replaced: DataFrame, path: str) -> None:
    """Remove ``replaced`` files of the archive; callers pass only what they wrote themselves."""

    def remove(rows: Iterable) -> None:
        files, folder = FileSystem.from_uri(path)
        for row in rows:
            files.delete_file(f"{folder}/{row['file']}")

    replaced.repartition(replaced.sparkSession.sparkContext.defaultParallelism).foreachPartition(remove)
