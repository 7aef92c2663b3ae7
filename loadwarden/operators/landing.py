"""What lies in a landing folder: file kinds, data-less files and repeated deliveries.

``lines`` is a table of ``path, line_no, line`` - the ``landing_lines``
table, or :func:`loadwarden.sources.text.read_numbered_lines` over real files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwarden.functions import is_csv_name

_BLANK = r"(?U)^\s*$"


def non_data_files(files: DataFrame) -> DataFrame:
    """Entries that are not CSV data files, with a ``kind``:
    ``directory``, ``partial_upload`` (``.tmp``), ``marker`` (``_`` prefix) or ``other``."""
    name = F.col("name")
    kind = (
        F.when(name.endswith("/"), "directory")
        .when(F.lower(name).endswith(".tmp"), "partial_upload")
        .when(name.startswith("_"), "marker")
        .otherwise("other")
    )
    return files.where(~is_csv_name("name")).select("path", "name", "size", kind.alias("kind"))


def first_file(files: DataFrame) -> DataFrame:
    """The listed file (not directory) with the smallest path, compared as UTF-8 bytes."""
    return files.where(~F.col("name").endswith("/")).orderBy("path").limit(1).select("path", "name", "size")


def empty_and_header_only_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed CSV files without data: ``empty`` (no line at all) or ``header_only``
    (line 1 is the only line that is not blank)."""
    shape = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") == 1) & ~F.col("line").rlike(_BLANK)).alias("header_lines"),
        F.count_if((F.col("line_no") != 1) & ~F.col("line").rlike(_BLANK)).alias("other_lines"),
    )
    listed = files.where(is_csv_name("name")).select("path", "name", "size", "modified_at")
    kind = (
        F.when(F.col("lines").isNull(), "empty")
        .when((F.col("header_lines") > 0) & (F.col("other_lines") == 0), "header_only")
    )
    return (
        listed.join(shape, "path", "left")
        .select("path", "name", kind.alias("kind"), "size", "modified_at")
        .where(F.col("kind").isNotNull())
    )


def content_fingerprints(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file (not directory): ``path``, ``size`` and a fingerprint of its bytes.

    A file's content is its lines in order, each followed by a newline.  The
    fingerprint combines the line count, the byte count and two independent
    64-bit hashes of every (line number, line) pair folded with XOR, so it is
    computed by one partial aggregation without bringing a file's lines
    together in one task.  Files without lines share the empty fingerprint.
    """
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("loadwarden"), "line", "line_no")).alias("h2"),
    )
    entries = files.where(~F.col("name").endswith("/")).select("path", "size")
    return entries.join(per_file, "path", "left").select(
        "path",
        "size",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        F.coalesce("h1", F.lit(0)).alias("h1"),
        F.coalesce("h2", F.lit(0)).alias("h2"),
    )


class FingerprintCollision(RuntimeError):
    """Two files share a content fingerprint but differ; never expected in practice."""


def verify_duplicate_groups(groups: DataFrame, lines: DataFrame) -> None:
    """Checks every reported file line by line against the first file of its group.

    Only lines of files in duplicate groups take part.  Raises
    ``FingerprintCollision`` if any file differs from its group's first file,
    so a reported group is known to be byte-identical rather than hashed alike.
    """
    members = groups.where(F.col("path") != F.col("group_first")).select("path", "group_first")
    firsts = groups.select(F.col("group_first").alias("first_path")).distinct()
    mine = lines.join(members, "path").select("group_first", "line_no", F.col("line").alias("mine"), "path")
    theirs = lines.join(firsts, lines.path == firsts.first_path).select(
        F.col("first_path").alias("group_first"), "line_no", F.col("line").alias("theirs")
    )
    differing = mine.join(theirs, ["group_first", "line_no"], "left").where(~F.col("mine").eqNullSafe(F.col("theirs")))
    bad = differing.select("path").limit(3).collect()
    if bad:
        raise FingerprintCollision(f"files share a fingerprint but differ: {[r['path'] for r in bad]}")


def duplicate_file_contents(files: DataFrame, lines: DataFrame, verify: bool = True) -> DataFrame:
    """Files whose content is byte-identical to at least one other file.

    Each such file is reported with ``group_first`` (smallest path of its
    group) and ``group_files`` (size of its group).  Groups are found by an
    aggregation on the fingerprint, never by comparing pairs of files; with
    ``verify`` the reported groups are then checked line by line (see
    :func:`verify_duplicate_groups`), so the result is exact.  Files in a
    group have equal line counts, so comparing each member's lines with the
    first file's lines of the same number covers every byte.
    """
    prints = content_fingerprints(files, lines)
    key = ["n_lines", "n_bytes", "h1", "h2"]
    groups = (
        prints.groupBy(*key)
        .agg(F.min("path").alias("group_first"), F.count(F.lit(1)).alias("group_files"))
        .where(F.col("group_files") >= 2)
    )
    result = prints.join(groups, key).select("path", "size", "group_first", "group_files")
    if verify:
        verify_duplicate_groups(result, lines)
    return result
