"""Document line rewrites against plain-Python versions, on built pages with awkward lines."""

from __future__ import annotations

import os
import re

from table_checks import assert_same_rows, spark_rows

from sheaf.operators.documents import (
    DEFAULT_FOOTER,
    DEFAULT_HEAD,
    DEFAULT_HEADER,
    digit_grouping,
    report_rewrite,
)
from sheaf.tables import PAGES, read_table


def group_run(run: str) -> str:
    head = len(run) % 3 or 3
    parts = [run[:head]] + [run[i : i + 3] for i in range(head, len(run), 3)]
    return " ".join(parts)


def group_line(line: str) -> str:
    out, run = [], []
    for ch in line:
        if ch.isdecimal():
            run.append(ch)
            continue
        if run:
            out.append(group_run("".join(run)))
            run = []
        out.append(ch)
    if run:
        out.append(group_run("".join(run)))
    return "".join(out)


def brute_force(html: str | None) -> str | None:
    if html is None:
        return None
    lines = html.split("\n")
    return "\n".join(line if i < 6 else group_line(line) for i, line in enumerate(lines))


PAGES_ROWS = [
    (1, "u", "\n".join(["1234567 x 2024"] * 8)),
    (2, "u", None),
    (3, "u", "a\nb\nc\nd\ne\nf\n12345.678901\r\n\n1\n12\n123\n1234\n"),
    (4, "u", "\n\n\n\n\n\n١٢٣٤ and １２３４５ x9999y"),
    (5, "u", ""),
    (6, "u", "1 2 3\n1000000"),
    (7, "u", "l1\nl2\nl3\nl4\nl5\nl6\n-1000,5000;99999999999999999999"),
]


def test_digit_grouping_matches_brute_force(spark):
    pages = spark.createDataFrame(PAGES_ROWS, PAGES)
    got = spark_rows(digit_grouping(pages))
    assert_same_rows(got, [(pid, brute_force(html)) for pid, _, html in PAGES_ROWS])


def test_digit_grouping_example(spark):
    pages = spark.createDataFrame(PAGES_ROWS[:1], PAGES)
    html = digit_grouping(pages).collect()[0]["html"].split("\n")
    assert html[5] == "1234567 x 2024"
    assert html[6] == "1 234 567 x 2 024"


def test_digit_grouping_on_odd_pages(spark, data_root):
    base = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(base, "pages.parquet")):
        base = os.path.join(data_root, "sf0.001")
    pages = read_table(spark, base, "pages")
    want = [(r["page_id"], brute_force(r["html"])) for r in pages.collect()]
    assert_same_rows(spark_rows(digit_grouping(pages)), want)


def rewrite_brute_force(html, head=DEFAULT_HEAD, header=DEFAULT_HEADER, footer=DEFAULT_FOOTER):
    if html is None:
        return None
    out = re.sub(r"<html>[\s\S]*?<body>", lambda m: head, html, flags=re.I)
    out = re.sub(r"<p.*?</tr>", lambda m: header, out, flags=re.I)
    lines = out.split("\n")
    for i, line in enumerate(lines):
        low = line.lower()
        if low.startswith("<tr>") and "</tr>" in low:
            lines[i] = re.sub("<tr><td>", lambda m: "<tr><td /><td>", line, flags=re.I)
    out = "\n".join(lines)
    return re.sub(r"</BODY>[\s\S]*?</HTML>", lambda m: footer, out, flags=re.I)


# Made-up report pages: mixed case tags, two head blocks, a header split over lines,
# carriage returns, rows that do not start a line, and templates holding $ and backslashes.
REPORT_ROWS = [
    (1, "u", "<HTML>\n<Head>x</head>\n<BODY>\n<p>Size</p><table><tr><th>a</th></tr>\n<tr><td>1</td></tr>\n<TR><TD>2</TD></TR>\r\n</body>\n</html>"),
    (2, "u", None),
    (3, "u", ""),
    (4, "u", "<html><body>a</body></html> and <html>\n<body>b</BODY>x</HTML>"),
    (5, "u", "<p>header\n</tr>\n <tr><td>not a row start</td></tr>\n<tr><td>no close"),
    (6, "u", "<tr><td>a</td><tr><td>b</td></tr>\n<pre>\r</tr>"),
]


def test_report_rewrite_matches_brute_force(spark):
    pages = spark.createDataFrame(REPORT_ROWS, PAGES)
    got = spark_rows(report_rewrite(pages))
    assert_same_rows(got, [(pid, rewrite_brute_force(html)) for pid, _, html in REPORT_ROWS])


def test_report_rewrite_keeps_templates_literal(spark):
    pages = spark.createDataFrame(REPORT_ROWS, PAGES)
    head, header, footer = "<h>$1 \\d $0</h>", "<th>$$</th>", "\\end$"
    got = spark_rows(report_rewrite(pages, head, header, footer))
    want = [(pid, rewrite_brute_force(html, head, header, footer)) for pid, _, html in REPORT_ROWS]
    assert_same_rows(got, want)
    first = dict(got)[1]
    assert first.startswith("<h>$1 \\d $0</h>\n<th>$$</th>\n<tr><td /><td>1</td></tr>")
    assert first.endswith("\\end$")


def test_report_rewrite_on_odd_pages(spark, data_root):
    base = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(base, "pages.parquet")):
        base = os.path.join(data_root, "sf0.001")
    pages = read_table(spark, base, "pages")
    want = [(r["page_id"], rewrite_brute_force(r["html"])) for r in pages.collect()]
    assert_same_rows(spark_rows(report_rewrite(pages)), want)
