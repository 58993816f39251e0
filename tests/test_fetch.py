"""The request plan and the fetch job, run offline against local files."""

from __future__ import annotations

import io
import os
import socket
import tempfile

from pyspark.sql import functions as F

from matchday.plans import fetching
from matchday.sources import fetch, landing


def test_plan_has_one_row_per_url(spark, sf_small):
    plan = fetching.fetch_request_plan(spark, sf_small)
    tracked = landing.read_table(spark, sf_small, "tracked_managers")
    managers = tracked.where("removed_at is null").select("manager_id").distinct().count()
    assert plan.count() == 1 + 38 + 37 + 38 * managers
    assert plan.select("url").distinct().count() == plan.count()
    assert plan.where("feed = 'fixtures'").agg(F.min("gameweek"), F.max("gameweek")).first() == (2, 38)
    assert plan.where("feed <> 'picks' and manager_id is not null").count() == 0


def test_fetch_lands_status_and_body(spark, sf_small):
    # Made-up reply files for the test, served through file:// URLs.
    root = tempfile.mkdtemp(prefix="matchday-api-")
    os.makedirs(f"{root}/api/event/3/live", exist_ok=True)
    with open(f"{root}/api/event/3/live/index.json", "w") as fh:
        fh.write('{"elements": []}')
    requests = spark.createDataFrame(
        [("live", 3, None, f"file://{root}/api/event/3/live/index.json"),
         ("live", 4, None, f"file://{root}/api/event/4/live/index.json")],
        "feed STRING, gameweek INT, manager_id BIGINT, url STRING")

    def transport(url, timeout):
        status, body, error = fetch.http_transport(url, timeout)
        return (200 if body is not None else 404), body, error

    landed = {r.gameweek: r for r in fetch.fetch(requests, transport, tasks=2).collect()}
    assert landed[3].status == 200 and landed[3].body == '{"elements": []}'
    assert landed[4].status == 404 and landed[4].body is None and landed[4].error
    assert landed[3].response_id != landed[4].response_id


def test_plan_matches_reference_sql(spark, sf_small):
    from compare import assert_same
    from matchday.plans import fetching_sql
    assert_same(fetching.fetch_request_plan(spark, sf_small), sf_small,
                fetching_sql.FETCH_REQUEST_PLAN_SQL)


class _CannedHost:
    """Stands in for a socket: each request gets the next reply, made up for the test; an empty one is a closed connection."""

    def __init__(self, replies):
        self.replies, self.asked = replies, []

    def sendall(self, data):
        self.asked.append(data.split(b" ")[1].decode())

    def makefile(self, mode):
        return io.BytesIO(self.replies.pop(0))

    def setsockopt(self, *option):
        pass

    close = setsockopt


def _canned(status, body, more=""):
    return f"HTTP/1.1 {status} X\r\nContent-Length: {len(body)}\r\n{more}\r\n{body}".encode()


def test_requests_share_a_connection(monkeypatch):
    # Made-up replies of two connections: the host closes the first one after three requests.
    hosts = [_CannedHost([_canned(200, "{}"), _canned(404, "none"), _canned(200, "[]"), b""]), _CannedHost([_canned(200, "4")])]
    opened = []
    monkeypatch.setattr(socket, "create_connection", lambda *a, **k: opened.append(hosts[len(opened)]) or opened[-1])
    got = [fetch.http_transport(f"http://shared.invalid/a?n={n}", 5.0) for n in range(4)]
    assert got == [(200, "{}", None), (404, "none", None), (200, "[]", None), (200, "4", None)]
    assert [h.asked for h in opened] == [["/a?n=0", "/a?n=1", "/a?n=2", "/a?n=3"], ["/a?n=3"]]


def test_redirects_are_followed_and_failures_reported(monkeypatch):
    # Made-up replies: urllib asks again, and then where it is sent.
    moved = _canned(302, "", "Location: /new\r\n")
    hosts = iter([_CannedHost([moved]), _CannedHost([moved]), _CannedHost([_canned(200, "here")]), _CannedHost([b""])])
    monkeypatch.setattr(socket, "create_connection", lambda *a, **k: next(hosts))
    assert fetch.http_transport("http://moved.invalid/old", 5.0) == (200, "here", None)
    status, body, error = fetch.http_transport("http://gone.invalid/", 5.0)
    assert (status, body) == (None, None) and error.startswith("RemoteDisconnected")
