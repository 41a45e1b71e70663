"""Aggregates kept per input file, so that a growing table is never aggregated twice.

Each run aggregates the files that no earlier run has seen, in one job, and
stores the result as a batch: the aggregates (``parts``), then the list of its
files (``files``), whose completed write makes the batch count.  A file that was
rewritten is aggregated anew, one that was removed no longer takes part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.sources import fs, sinks

#: The column that names the file of a row.
FILE = "__file"
BATCH = "__batch"


def aggregate_files(rows: DataFrame, path: str, store: str, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The aggregates of every file of the table at ``path``, reading only files not yet in ``store``.

    ``rows`` is the scan of that table.  ``aggregate`` gets it with the column
    ``FILE`` and must group by it; the result has one set of rows per file, without
    the file's name, for the caller to merge.  Only the lists of files pass through
    the driver, as they do in any scan.
    """
    spark = rows.sparkSession
    # A URI without a host is written as file:/x or file:///x, depending on who writes it.
    file = F.regexp_replace("_metadata.file_path", "^([^:/]+):///", "$1:/")
    present = {re.sub("^([^:/]+):///", r"\1:/", uri): version for uri, version in fs.data_files(spark, path).items()}
    if not present:
        return aggregate(rows.withColumn(FILE, file)).drop(FILE)

    batches = [b for b in fs.folders(spark, store) if fs.is_committed(spark, f"{store}/{b}/files")]
    batch_of: dict[str, str] = {}  # runs at the same time may both have stored a file: one batch counts
    if batches:
        for r in spark.read.parquet(*[f"{store}/{b}/files" for b in batches]).collect():
            if present.get(r.file) == r.version:
                batch_of[r.file] = min(r.batch, batch_of.get(r.file, r.batch))

    new = sorted(present.keys() - batch_of.keys())
    if new:
        # A condition on the file's name is applied when files are listed: the others are not opened.
        unseen = rows.where(file.isin(new)) if batch_of else rows
        batch = hashlib.sha1(repr([(f, present[f]) for f in new]).encode()).hexdigest()[:16]
        parts = aggregate(unseen.withColumn(FILE, file)).withColumn(BATCH, F.lit(batch))
        sinks.sink_parquet(parts, f"{store}/{batch}/parts")
        listed = spark.createDataFrame([(batch, f, present[f]) for f in new], "batch string, file string, version string")
        sinks.sink_parquet(listed.coalesce(1), f"{store}/{batch}/files")
        batch_of |= dict.fromkeys(new, batch)

    parts = spark.read.parquet(*[f"{store}/{b}/parts" for b in sorted(set(batch_of.values()))])
    wanted = spark.createDataFrame([(b, f) for f, b in batch_of.items()], f"{BATCH} string, {FILE} string")
    return parts.join(wanted, [BATCH, FILE], "left_semi").drop(BATCH, FILE)
