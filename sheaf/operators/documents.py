"""Line-level rewrites of stored documents, expressed as Column expressions.

A document is split on line feeds into an array of lines; each rewrite is a ``transform``
over that array, so the work stays inside whole-stage code generation and a document is
never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_GROUPED_LINE = 7  # lines before this one are a header and keep their digits as they are

# A decimal digit (any script) followed by a whole number of three-digit groups and then a
# non-digit or the end of the line gets a space after it.
THOUSANDS_GAP = r"(\p{Nd})(?=(?:\p{Nd}{3})+(?!\p{Nd}))"


def group_thousands(line: Column) -> Column:
    """Every digit run of ``line`` grouped in threes from the right with spaces."""
    return F.regexp_replace(line, THOUSANDS_GAP, "$1 ")


def map_lines(text: Column, fn, first_line: int = 1) -> Column:
    """Apply ``fn`` to lines ``first_line`` onwards of ``text``; NULL text stays NULL.

    Lines are split on '\\n' only, so a carriage return stays part of its line, and the
    trailing empty line after a final '\\n' is kept.
    """
    lines = F.split(text, "\n", -1)
    return F.array_join(
        F.transform(lines, lambda line, i: F.when(i >= first_line - 1, fn(line)).otherwise(line)),
        "\n",
    )


def digit_grouping(pages: DataFrame, first_line: int = FIRST_GROUPED_LINE) -> DataFrame:
    """``pages`` with the digit runs of each html line from ``first_line`` on thousands-grouped."""
    return pages.select("page_id", map_lines(F.col("html"), group_thousands, first_line).alias("html"))


# The rewrite rules of a size report, applied in this order and matched case-insensitively:
# the head block up to the body tag, a table header that ends within its line, the table
# rows (which get an empty leading cell) and the footer from the closing body tag on.
HEAD_BLOCK = r"(?i)<html>[\s\S]*?<body>"
TABLE_HEADER = r"(?id)<p.*?</tr>"  # 'd': only a line feed ends a line, as '.' never crosses it
ROW_START = "<tr><td>"
ROW_WITH_LEADING_CELL = "<tr><td /><td>"
FOOTER_BLOCK = r"(?i)</BODY>[\s\S]*?</HTML>"

DEFAULT_HEAD = (
    '<html>\n<head>\n<meta charset="utf-8">\n<title>Folder sizes</title>\n'
    "<style>td{padding:0 .5em;text-align:right}td:nth-child(2){text-align:left}</style>\n"
    "</head>\n<body>"
)
DEFAULT_HEADER = "<table>\n<tr><th /><th>Folder</th><th>Size</th><th>Files</th><th>Folders</th></tr>"
DEFAULT_FOOTER = "</table>\n</body>\n</html>"


def literal_replacement(template: str) -> str:
    """``template`` escaped so that a regex replacement inserts it as it is."""
    return template.replace("\\", "\\\\").replace("$", "\\$")


def add_leading_cell(line: Column) -> Column:
    """A table-row line (starts with ``<tr>`` and holds ``</tr>``) with an empty first cell."""
    lower = F.lower(line)
    is_row = lower.startswith("<tr>") & lower.contains("</tr>")
    return F.when(is_row, F.regexp_replace(line, "(?i)" + ROW_START, ROW_WITH_LEADING_CELL)).otherwise(line)


def rewrite_report(
    html: Column,
    head: str = DEFAULT_HEAD,
    header: str = DEFAULT_HEADER,
    footer: str = DEFAULT_FOOTER,
) -> Column:
    """``html`` with its head block, table header and footer swapped and its rows widened.

    Every occurrence of each block is replaced, in rule order; the row rule runs after the
    header swap, so rows a header template brings in are widened too.
    """
    out = F.regexp_replace(html, HEAD_BLOCK, literal_replacement(head))
    out = F.regexp_replace(out, TABLE_HEADER, literal_replacement(header))
    out = map_lines(out, add_leading_cell)
    return F.regexp_replace(out, FOOTER_BLOCK, literal_replacement(footer))


def report_rewrite(
    pages: DataFrame,
    head: str = DEFAULT_HEAD,
    header: str = DEFAULT_HEADER,
    footer: str = DEFAULT_FOOTER,
) -> DataFrame:
    """``pages`` with each html document rewritten by :func:`rewrite_report`."""
    return pages.select("page_id", rewrite_report(F.col("html"), head, header, footer).alias("html"))
