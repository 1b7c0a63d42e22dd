"""Error payloads and connection details of refresh monitoring, on rows made up for the tests."""

import pytest

from sheaf.operators.monitoring import match_connections, parse_run_errors

NO_DETAILS, BAD = ("Unknown", "No details available"), ("Unknown", "Error parsing JSON")


@pytest.fixture(scope="module")
def parsed(spark):
    """Maps a payload to the error code and description read from it."""

    def parse(payloads):
        runs = spark.createDataFrame([(p,) for p in payloads], "service_exception_json string")
        return {r[0]: (r[1], r[2]) for r in parse_run_errors(runs).collect()}

    return parse


def test_error_payloads(parsed):
    want = {
        None: NO_DETAILS,
        "": NO_DETAILS,
        "{bad": BAD,
        '{"errorCode":"A","errorDescr': BAD,
        "{}": (None, None),
        "[1, 2]": (None, None),
        '{"errorCode":"A","errorDescription":"it failed"}': ("A", "it failed"),
        '{"errorcode":"A","errorDescription":null}': (None, None),
        '{"errorCode":"A","errorCode":"B"}': ("B", None),
        ' {"errorCode":"A","more":{"x":1,"x":2}} ': ("A", None),
        '{"errorCode":"A","errorCode":"B","errorDescr': BAD,
        '{"errorCode":"A","errorCode":}': BAD,
    }
    assert parsed(list(want)) == want


def test_connections_match_by_server_and_database_or_by_path(spark):
    details = {
        "d1": '{"server":"SQL1","database":"Sales"}',
        "d2": '{"path":"//Share/Book.xlsx"}',
        "d3": '{"server":"sql1","database":""}',
        "d4": '{"server":"old","server":"sql1","database":"sales"}',
        "d5": "{bad",
        "d6": None,
    }
    datasets = spark.createDataFrame(
        [(d, [("Sql", text)]) for d, text in details.items()],
        "dataset_id string, sources array<struct<source_type:string,connection_details:string>>",
    )
    gateway = spark.createDataFrame(
        [("g", "s1", '{"server":"sql1","database":"SALES"}'), ("g", "s2", '{"path":"//share/book.xlsx"}'), ("g", "s3", "{}")],
        "gateway_id string, source_id string, connection_details string",
    )
    got = sorted(tuple(r) for r in match_connections(datasets, gateway).select("dataset_id", "source_id").collect())
    assert got == [("d1", "s1"), ("d2", "s2"), ("d4", "s1")]
