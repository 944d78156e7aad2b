"""Write ordered text files with custom file names, which Spark's writers do not support.

Parallel tasks sort and concatenate the lines into chunks and write them to a hidden staging folder.
One task per file then copies its chunks, one at a time, into a hidden temporary file and renames
it. No task holds a whole file in memory, each file appears atomically, and task retries are
idempotent. The folder must be on a file system that PyArrow can access from the executors.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from batchguard.functions.arithmetic import integer_divide
from batchguard.runtime import partition_for_work
from batchguard.sources.folders import create_folder, staging_folder

LINES_PER_PIECE = 50_000

# Location of a compressed chunk in its part file (``spool``). Each task writes one part file.
_SPOOLED = pa.schema(
    {
        "path": pa.string(),
        "piece": pa.int32(),
        "spool": pa.string(),
        "offset": pa.int64(),
        "n_stored": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


def write_named_files(
    lines: DataFrame,
    folder: str,
    header: str,
    even_if_empty: Column | None = None,
    n_lines: int = 0,
) -> None:
    """Write each ``line_text`` to its ``path`` in a folder, after a header, ordered by ``place``.

    ``place`` is a zero-based index, unique within a file. Existing files are overwritten.
    ``even_if_empty`` is a literal path whose file is written even if it has no lines.
    When writing a single file, pass its line count as ``n_lines`` to run one task per chunk.
    """
    spark = lines.sparkSession
    folder_uri = create_folder(spark, folder)
    lines = lines.withColumn(
        "piece", integer_divide(F.col("place"), LINES_PER_PIECE).cast("int")
    )
    if n_lines:
        lines = lines.repartitionById(math.ceil(n_lines / LINES_PER_PIECE), "piece")
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line_text")))[
        "line_text"
    ]
    chunks = lines.groupBy("path", "piece").agg(
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text")
    )
    if even_if_empty is not None:
        chunks = chunks.union(
            spark.range(0, 1, 1, 1).select(even_if_empty, F.lit(-1), F.lit(""))
        )
    with staging_folder(spark, folder) as staging_name:
        write_parts = partial(_write_part_files, folder_uri, staging_name)
        manifest = chunks.mapInArrow(write_parts, from_arrow_schema(_SPOOLED))
        by_file = partition_for_work(manifest, "path").sortWithinPartitions(
            "path", "piece"
        )
        by_file.mapInArrow(
            partial(_merge_part_files, folder_uri, header), "nothing int"
        ).collect()


def _write_part_files(
    address: str, working: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(address)
    part_path = f"{root}/{working}/{uuid.uuid4().hex}"
    manifest = []
    with fs.open_output_stream(part_path) as file:
        for batch in batches:
            for path, chunk_id, text in zip(
                batch["path"], batch["piece"], batch["text"]
            ):
                compressed = pa.compress(text.as_buffer())
                extent = file.tell(), compressed.size, text.as_buffer().size
                manifest.append((path.as_py(), chunk_id.as_py(), part_path, *extent))
                file.write(compressed)
    yield pa.RecordBatch.from_struct_array(pa.array(manifest, pa.struct(_SPOOLED)))


def _merge_part_files(
    address: str, header: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(address)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for path, file_chunks in groupby(chunks, key=itemgetter("path")):
        target_path = _resolve_under_root(root, path)
        tmp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp_path) as file:
            file.write(f"{header}\n".encode())
            for chunk in file_chunks:
                with fs.open_input_file(chunk["spool"]) as part_file:
                    compressed = part_file.read_at(chunk["n_stored"], chunk["offset"])
                file.write(pa.decompress(compressed, chunk["n_bytes"]))
        fs.create_dir(posixpath.dirname(target_path))
        fs.move(tmp_path, target_path)
    return iter(())


def _resolve_under_root(root: str, name: str) -> str:
    path = posixpath.normpath(f"{root}/{name}")
    if not path.startswith(f"{root}/"):
        raise ValueError(f"the file name {name!r} leads out of its folder")
    return path
