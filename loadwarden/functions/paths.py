"""One spelling per file.

A file reaches the tables under several spellings: the listing writes
``file:/d/a b.csv``, Spark's ``input_file_name()`` writes ``file:///d/a%20b.csv``
and users type ``/d/a b.csv``.  The canonical path drops a leading ``file:``,
collapses the leading slashes to one and, for URIs taken from a scan, decodes
``%XX`` escapes as UTF-8 while keeping ``+`` a plus sign.  All matching of files
across tables happens on this form.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_path(c) -> Column:
    """Canonical form of a listing or ledger path: no scheme, one leading slash."""
    no_scheme = F.regexp_replace(_col(c), r"^file:", "")
    return F.regexp_replace(no_scheme, r"^/+", "/")


def canonical_source(c) -> Column:
    """Canonical form of a scanned file URI: like :func:`canonical_path`, with escapes decoded.

    ``url_decode`` would turn ``+`` into a space, so plus signs are escaped
    first.  A value that is not a valid escape sequence is kept as it is.
    """
    stripped = canonical_path(c)
    decoded = F.try_url_decode(F.replace(stripped, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, stripped)


def parent_folder(c) -> Column:
    """Everything before the last ``/``; ``''`` when there is none."""
    return F.regexp_extract(_col(c), r"(?s)^(.*)/", 1)


def is_csv_name(c) -> Column:
    """True for names ending in ``.csv`` in any letter case."""
    return F.lower(_col(c)).endswith(".csv")


def names_no_file(c) -> Column:
    """True for stored sources whose canonical path is empty (``''`` or a bare ``file:``).

    Checking the stored value avoids computing the canonical form per row.
    """
    return _col(c).isin("", "file:")
