"""Tests for listing parsing, archive extraction, landing and bronze loads. All pages and corrupt archives are synthetic."""

import hashlib
import io
import os
import re
import zipfile
import zlib
from datetime import date, datetime, timedelta
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsgauge.plans.events.index import update_gold_index
from newsgauge.plans.ingest.backfill import (
    archive_mirror_checksums,
    articles_archive_backfill,
    backfill_articles,
    backfill_events,
    crawl_paths,
    events_archive_backfill,
    mirror_archives,
)
from newsgauge.plans.ingest.bronze import (
    articles_bronze_load,
    bronze_path,
    events_bronze_load,
    load_article_files,
    load_article_lines,
    load_event_files,
    quarantined_lines,
)
from newsgauge.plans.ingest.listing import archive_links
from newsgauge.sources.landing import landing_manifest
from newsgauge.sources.merge_table import MergeTable
from newsgauge.sources.schemas import ARTICLE_HEADERS, EVENT_COLUMNS
from newsgauge.streaming import daily_feeds
from newsgauge.streaming.landing import land_daily_files, land_new_downloads
from newsgauge.streaming.sql import STREAM_DAILY_INDEX, STREAM_ECONOMIC_TONE
from tests.support import (
    assert_rows,
    format_feed_date,
    create_data_dir,
    make_event,
    rows_of,
    run_sql,
    write_rows,
    make_zip_archive,
)

pytestmark = pytest.mark.filterwarnings("ignore:Duplicate name")

BASE_URL = "http://feeds.example/events/"


def at(hour: int) -> datetime:
    return datetime(2024, 1, 11, hour)


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def make_listing_pages(*names: str) -> list[tuple]:
    return [
        (
            1,
            f"{BASE_URL}index.html",
            at(0),
            "\n".join(f'<a href="{name}">' for name in names),
        )
    ]


def read_files(directory) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in directory.iterdir()
        if file.name != "_manifest"
    }


def make_event_line(**overrides: object) -> str:
    return "\t".join(
        str(make_event(**overrides).get(name, "")) for name in EVENT_COLUMNS
    )


def parse_listed_archives(data_dir: str) -> dict[str, set[int]]:
    """Map each archive URL to the IDs of the pages that list it, using the standard library HTML parser."""
    page_ids_by_url = {}
    for page in pq.read_table(f"{data_dir}/index_pages.parquet").to_pylist():
        tags, parser = [], HTMLParser()
        parser.handle_starttag = lambda *tag: tags.append(tag)
        parser.feed(page["html"] or "")
        for href in (
            dict(attributes).get("href", "") for name, attributes in tags if name == "a"
        ):
            url = (
                href
                if href.startswith("http://")
                else f"{page['url'].rpartition('/')[0]}/{href}"
            )
            if url.endswith(".zip"):
                page_ids_by_url.setdefault(url, set()).add(page["page_id"])
    return page_ids_by_url


def get_valid_downloads(data_dir: str) -> list[dict]:
    """Return the downloads that are valid ZIP archives, oldest first, with their extracted members in ``files``."""
    valid_downloads = []
    for download in pq.read_table(f"{data_dir}/feed_archives.parquet").to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(download["content"] or b""))
            valid_downloads.append(
                {
                    **download,
                    "files": {name: archive.read(name) for name in archive.namelist()},
                }
            )
        except (zipfile.BadZipFile, zlib.error):
            continue
    return sorted(
        valid_downloads,
        key=lambda download: (download["fetched_at"], download["download_id"]),
    )


def parse_tsv(content: bytes) -> list[list[str | None]]:
    return [
        [field or None for field in line.split("\t")]
        for line in re.split(r"\r?\n", content.decode())
        if line
    ]


def test_archive_links_match_stdlib_html_parser(spark, given):
    expected = [
        (url, len(page_ids)) for url, page_ids in parse_listed_archives(given).items()
    ]
    assert_rows(archive_links(spark, given).select("url", "page_count"), expected)


def test_archive_links_handle_html_edge_cases(spark, tmp_path):
    html = """<A\nHREF = 'a.gkg.csv.zip'> <a href=b.csv.zip>b</a> <a title="x > y href=no.zip" href="it's.zip">
        <!-- <a href="hidden.zip">\n --> <a data-href="no.zip"> <abbr href="no.zip"> <link href="no.zip">
        <img alt='<a href="no.zip">'> <script>x = '<a href="no.zip">'</script> 1 < 2 <a href="c.ZIP">
        <a class="x"href="https://other.example/d&amp;.zip" href="no.zip"> <a href=b.csv.zip> <a href="">
        <!-- <a href="never-closed.zip">"""
    pages = [
        (1, f"{BASE_URL}index.html", at(0), html),
        (2, BASE_URL, at(0), "<a href=b.csv.zip>"),
        (3, BASE_URL, at(0), None),
    ]
    assert_rows(
        archive_links(spark, create_data_dir(tmp_path, index_pages=pages)),
        [
            (f"{BASE_URL}a.gkg.csv.zip", "a.gkg.csv.zip", "gkg.csv.zip", 1),
            (f"{BASE_URL}b.csv.zip", "b.csv.zip", ".csv.zip", 2),
            (f"{BASE_URL}it's.zip", "it's.zip", ".zip", 1),
            ("https://other.example/d&amp;.zip", "d&amp;.zip", ".zip", 1),
        ],
    )


def test_archive_links_handle_very_long_page(spark, tmp_path):
    html = (
        "<p class=x>text</p>" * 50_000
        + f"<!--{'-' * 200_000}--><a {'x=1 ' * 20_000} href=last.zip>"
    )
    links_df = archive_links(
        spark, create_data_dir(tmp_path, index_pages=[(1, BASE_URL, at(0), html)])
    )
    assert_rows(links_df.select("file_name"), [("last.zip",)])


def test_event_backfill_lands_latest_valid_files_and_is_idempotent(spark, tmp_path):
    corrupt_archive = make_zip_archive(
        ("a.CSV", b"fine"), ("z.CSV", b"payload")
    ).replace(b"payload", b"garbled")
    downloads = [
        (
            1,
            f"{BASE_URL}a.zip",
            at(1),
            make_zip_archive(("a.CSV", b"old"), ("empty.CSV", b""), ("folder/", b"")),
        ),
        (2, f"{BASE_URL}a.zip", at(2), make_zip_archive(("a.CSV", b"tied"))),
        (
            3,
            f"{BASE_URL}b.zip",
            at(2),
            make_zip_archive(
                ("a.CSV", b"first"), ("a.CSV", b"new"), ("../out.gz", b"kept in")
            ),
        ),
        (4, f"{BASE_URL}a.zip", at(3), corrupt_archive),
        (5, f"{BASE_URL}a.zip", at(4), make_zip_archive(("a.CSV", b"cut"))[:-9]),
        (6, f"{BASE_URL}a.zip", at(5), None),
        (7, f"{BASE_URL}unlisted.zip", at(6), make_zip_archive(("a.CSV", b"unlisted"))),
    ]
    data_dir = create_data_dir(
        tmp_path,
        index_pages=make_listing_pages("a.zip", "b.zip"),
        feed_archives=downloads,
    )
    for _ in range(2):
        landed_df = backfill_events(
            spark,
            *crawl_paths(data_dir),
            f"{tmp_path}/lánding 1%",
            f"{tmp_path}/broken",
        )
        assert read_files(tmp_path / "lánding 1%") == {
            "a.CSV": b"new",
            "empty.CSV": b"",
            "%2E.%2Fout.gz": b"kept in",
        }
    expected = [
        ("a.CSV", 3, 3, md5(b"new")),
        ("empty.CSV", 1, 0, md5(b"")),
        ("../out.gz", 3, 7, md5(b"kept in")),
    ]
    assert_rows(landed_df, expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/broken").select("download_id"),
        [(4,), (5,), (6,)],
    )


def test_article_backfill_reports_every_listed_archive(spark, tmp_path):
    landed_url, failed_url, absent_url = (
        f"{BASE_URL}{i}.gkg.csv.zip" for i in range(3)
    )
    downloads = [
        (1, landed_url, at(1), make_zip_archive(("dropped.csv", b"old"))),
        (
            2,
            landed_url,
            at(2),
            make_zip_archive(("a.csv", b"abc"), ("b.txt", b"de"), ("folder/", b"")),
        ),
        (3, landed_url, at(3), b"<html>not found</html>"),
        (4, failed_url, at(1), None),
    ]
    data_dir = create_data_dir(
        tmp_path,
        index_pages=make_listing_pages(landed_url, failed_url, absent_url),
        feed_archives=downloads,
    )
    assert_rows(
        backfill_articles(spark, *crawl_paths(data_dir), f"{tmp_path}/landing"),
        [
            (landed_url, "landed", 3, 1, 2, 2, 5),
            (failed_url, "failed", 1, 1, None, 0, 0),
            (absent_url, "absent", 0, 0, None, 0, 0),
        ],
    )
    assert read_files(tmp_path / "landing") == {"a.csv": b"abc", "b.txt": b"de"}


def test_mirror_verifies_copies_against_latest_listed_checksum(spark, tmp_path):
    valid_md5, wrong_md5 = md5(b"bytes"), "f" * 32
    old_html = (
        f"<a href=ok.csv.zip> MD5: {wrong_md5}\n<a href=bad.csv.zip> (MD5: {wrong_md5})"
    )
    new_html = f"""<a href=none.csv.zip>x</a> <a href=ok.csv.zip>x</a> <a name=top> (MD5: {valid_md5.upper()})
        <a href=ok.csv.zip> MD5: {wrong_md5}\n<a href=bad.csv.zip>\nMD5: {valid_md5} <a href=gone.csv.zip> MD5: {valid_md5}"""
    downloads = [
        (n, f"{BASE_URL}{name}.csv.zip", at(1), b"bytes")
        for n, name in enumerate(["ok", "bad", "none"])
    ]
    downloads += [
        (8, f"{BASE_URL}ok.csv.zip", at(0), b"older"),
        (9, f"{BASE_URL}ok.csv.zip", at(2), None),
    ]
    pages = [(2, BASE_URL, at(0), old_html), (1, BASE_URL, at(1), new_html)]
    data_dir = create_data_dir(tmp_path, index_pages=pages, feed_archives=downloads)
    assert_rows(
        mirror_archives(spark, *crawl_paths(data_dir), f"{tmp_path}/mirror"),
        [
            (f"{BASE_URL}ok.csv.zip", valid_md5, valid_md5, 5, "ok"),
            (f"{BASE_URL}bad.csv.zip", wrong_md5, valid_md5, 5, "mismatch"),
            (f"{BASE_URL}none.csv.zip", None, valid_md5, 5, "unverified"),
            (f"{BASE_URL}gone.csv.zip", valid_md5, None, None, "missing"),
        ],
    )
    assert read_files(tmp_path / "mirror") == dict.fromkeys(
        ["ok.csv.zip", "bad.csv.zip", "none.csv.zip"], b"bytes"
    )


def test_load_preserves_unsafe_or_very_long_archive_member_names(spark, tmp_path):
    long_path = "/".join(["é" * 40] * 7)
    names = [
        "_hidden.CSV",
        "sub/a:b.CSV",
        "100%25+[x].CSV",
        f"a/{long_path}/last.CSV",
        f"b/{long_path}/last.CSV",
    ]
    unsafe_zip = make_zip_archive(*((name, b"short") for name in names))
    plain_zip = make_zip_archive(("plain.CSV", b"short"))
    downloads = [
        (1, f"{BASE_URL}a.zip", at(1), unsafe_zip),
        (2, f"{BASE_URL}b.zip", at(1), plain_zip),
    ]
    data_dir = create_data_dir(
        tmp_path,
        index_pages=make_listing_pages("a.zip", "b.zip"),
        feed_archives=downloads,
    )
    expected = [
        ("events", name, "short", "bad_width") for name in (*names, "plain.CSV")
    ]
    assert_rows(quarantined_lines(spark, data_dir), expected)


def test_backfill_load_and_index_are_idempotent(spark, tmp_path):
    downloads = [
        (
            1,
            f"{BASE_URL}a.zip",
            at(5),
            make_zip_archive(("a.CSV", make_event_line().encode())),
        )
    ]
    data_dir = create_data_dir(
        tmp_path,
        index_pages=make_listing_pages("a.zip"),
        feed_archives=downloads,
        watched_countries=[("AA",)],
    )
    mtimes = set()
    for _ in range(2):
        backfill_events(
            spark, *crawl_paths(data_dir), f"{tmp_path}/landing", f"{tmp_path}/broken"
        )
        mtimes.add((tmp_path / "landing" / "a.CSV").stat().st_mtime_ns)
        assert_rows(
            load_event_files(spark, f"{tmp_path}/landing", f"{tmp_path}/load").select(
                "landed_at"
            ),
            [(at(5),)],
        )
        input_paths = (
            bronze_path(f"{tmp_path}/load"),
            f"{data_dir}/watched_countries.parquet",
        )
        index_df = update_gold_index(spark, *input_paths, f"{tmp_path}/index")
        assert_rows(
            index_df, [(date(2024, 1, 10), "AA", 1.0, 1.0, 1, 1, date(2024, 1, 1))]
        )
    assert len(mtimes) == 1


def test_article_load_scans_once_without_python_udfs_or_hash_shuffle(
    spark, tmp_path, written_plans
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_bytes(b"\xef\xbb\xbfDATE\t\xff\nd\tx\n")
    assert_rows(
        load_article_files(spark, f"{tmp_path}/landing", f"{tmp_path}/load").select(
            "article_date"
        ),
        [("d",)],
    )
    (plan,) = (plan for plan in written_plans if "FileScan text" in plan)
    assert plan.count("FileScan text") == 1
    assert not re.search("Python|Arrow|hashpartitioning", plan)


@pytest.mark.parametrize("split_bytes", ["5", "6", "1m"])
def test_article_load_uses_per_file_header_for_any_split_size(
    spark, spark_conf, tmp_path, split_bytes
):
    (tmp_path / "landing").mkdir()
    header = b"TONE\tDATE\tTONE"
    (tmp_path / "landing" / "a.csv").write_bytes(
        b"\n\r\n\r\n\n%b\r\n1\td\t2\r\n%b\n\t\t\nx" % (header, header)
    )
    (tmp_path / "landing" / "b.csv").write_bytes(b'DATE\tTHEMES\nd\t"A;\nd\t"A;\n')
    (tmp_path / "landing" / "c.csv").write_bytes(b"DATE")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with spark_conf(split_conf):
        loaded_df = load_article_files(spark, f"{tmp_path}/landing", f"{tmp_path}/load")
    assert_rows(
        loaded_df.select("file_name", "status", "article_date", "themes", "tone"),
        [
            ("a.csv", "ok", "d", None, "1"),
            ("a.csv", "ok", "DATE", None, "TONE"),
            ("a.csv", "ok", None, None, None),
            ("a.csv", "bad_width", None, None, None),
            *[("b.csv", "ok", "d", '"A;', None)] * 2,
        ],
    )


def test_backfills_match_sequential_extraction(spark, given):
    listed_urls = parse_listed_archives(given)
    event_files = {}
    article_archives = {}
    for download in get_valid_downloads(given):
        url, download_id, files = (
            download["url"],
            download["download_id"],
            download["files"],
        )
        if url in listed_urls and "/events/" in url:
            event_files |= {
                name: (name, download_id, len(content), md5(content))
                for name, content in files.items()
            }
        if url in listed_urls and url.endswith("gkg.csv.zip"):
            article_archives[url] = (
                url,
                download_id,
                len(files),
                sum(map(len, files.values())),
            )
    assert_rows(events_archive_backfill(spark, given), event_files.values())
    landed_df = articles_archive_backfill(spark, given).filter("status = 'landed'")
    assert_rows(
        landed_df.select("url", "download_id", "files", "size_bytes"),
        article_archives.values(),
    )


def test_mirror_checksums_match_line_by_line_listing_parse(spark, given):
    checksums = {}
    for html in (
        run_sql("FROM index_pages ORDER BY fetched_at, page_id", given)["html"]
        .drop_null()
        .to_pylist()
    ):
        checksums |= dict(
            re.findall(r">([^<>]+)</a>.*md5: ([0-9a-f]{32})", html.lower())
        )
    latest_downloads_sql = """
        SELECT DISTINCT ON (url) url, md5(content), octet_length(content) FROM feed_archives
        WHERE content IS NOT NULL ORDER BY fetched_at DESC, download_id DESC"""
    metadata_by_url = {
        url: metadata
        for url, *metadata in rows_of(run_sql(latest_downloads_sql, given))
    }
    expected = [
        (
            url,
            checksums.get(url.rpartition("/")[2]),
            *metadata_by_url.get(url, (None, None)),
        )
        for url in parse_listed_archives(given)
        if url.endswith(".csv.zip")
    ]
    assert_rows(archive_mirror_checksums(spark, given).drop("status"), expected)


def test_event_load_matches_sequential_extraction(spark, given):
    listed_urls, files = parse_listed_archives(given), {}
    for download in get_valid_downloads(given):
        if download["url"] in listed_urls and "/events/" in download["url"]:
            files |= download["files"]
    expected = []
    for name in (name for name in files if name.endswith(".CSV")):
        for fields in parse_tsv(files[name]):
            if len(fields) == 58 and (fields[0] or "").isdigit():
                expected.append(
                    (
                        name,
                        "ok",
                        int(fields[0]),
                        *(fields[i] for i in (1, 6, 26, 30, 31, 51, 57)),
                    )
                )
            else:
                expected.append(
                    (name, "bad_id" if len(fields) == 58 else "bad_width", *[None] * 8)
                )
    assert_rows(events_bronze_load(spark, given), expected)


def test_article_load_matches_sequential_extraction(spark, given):
    listed_urls = {
        url for url in parse_listed_archives(given) if url.endswith("gkg.csv.zip")
    }
    files_by_url = {
        download["url"]: download["files"]
        for download in get_valid_downloads(given)
        if download["url"] in listed_urls
    }
    expected = []
    for name, content in (
        file
        for files in files_by_url.values()
        for file in files.items()
        if file[0].endswith(".csv")
    ):
        lines = parse_tsv(content)
        for fields in lines[1:]:
            record = dict(zip(lines[0], fields)) if len(fields) == len(lines[0]) else {}
            expected.append(
                (
                    name,
                    "ok" if record else "bad_width",
                    *map(record.get, ARTICLE_HEADERS.values()),
                )
            )
    assert_rows(articles_bronze_load(spark, given), expected)


def expected_daily_files(data_dir: str) -> list[tuple]:
    """Return the feed, name, date, download ID and content of each file that the daily job should land."""
    expected = {}
    for download in get_valid_downloads(data_dir):
        name = download["url"].rpartition("/")[2][:-4]
        file_date = download["fetched_at"].date() - timedelta(1)
        feed = (
            "events"
            if name.endswith(".export.CSV")
            else "articles" if name.endswith(".gkg.csv") else None
        )
        if (
            feed
            and name.startswith(format_feed_date(file_date))
            and (content := download["files"].get(name)) is not None
        ):
            expected[name] = (feed, name, file_date, download["download_id"], content)
    return list(expected.values())


def test_daily_landing_matches_sequential_extraction(spark, given):
    expected = [
        (*metadata, len(content), md5(content))
        for *metadata, content in expected_daily_files(given)
    ]
    assert_rows(land_daily_files(spark, given), expected)


def test_daily_workflow_matches_sequential_extraction(spark, given, tmp_path):
    events, articles = [], []
    for feed, *_, content in expected_daily_files(given):
        lines = parse_tsv(content)
        if feed == "events":
            events += [
                (0, *fields[1:])
                for fields in lines
                if len(fields) == 58 and (fields[0] or "").isdigit()
            ]
        else:
            valid_records = (
                dict(zip(lines[0], fields))
                for fields in lines[1:]
                if len(fields) == len(lines[0])
            )
            articles += [
                tuple(map(record.get, ARTICLE_HEADERS.values()))
                for record in valid_records
            ]
    lookup_tables = {
        name: rows_of(run_sql(f"FROM {name}", given))
        for name in ("watched_countries", "theme_labels")
    }
    reference_sql = f"""
        SELECT country, event_date, coalesce(event_count, 0), goldstein_wa, tone_wa, coalesce(articles, 0), tone
        FROM ({STREAM_DAILY_INDEX})
        FULL JOIN ({STREAM_ECONOMIC_TONE}) tones(country, event_date, articles, tone) USING (country, event_date)"""
    expected = run_sql(
        reference_sql,
        create_data_dir(
            tmp_path, news_events=events, news_articles=articles, **lookup_tables
        ),
    )
    assert len(expected) > 0
    assert_rows(daily_feeds.daily_feeds_workflow(spark, given), rows_of(expected))


def test_redelivered_file_replaces_only_its_own_rows_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    create_data_dir(
        tmp_path,
        watched_countries=[("AA",), ("BB",)],
        theme_labels=[("TRADE", "ECONOMIC")],
    )
    paths = [
        f"{tmp_path}/{name}"
        for name in (
            "inbox",
            "job",
            "watched_countries.parquet",
            "theme_labels.parquet",
        )
    ]

    def write_downloads(batch_id: int, files: dict[str, str]) -> None:
        downloads = [
            (
                10 * batch_id + n,
                f"{BASE_URL}{name}.zip",
                datetime(2024, 1, int(name[6:8]) + 1),
                make_zip_archive((name, text.encode())),
            )
            for n, (name, text) in enumerate(files.items())
        ]
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet", "feed_archives", downloads
        )

    redelivered_file = "20240110.a +é.export.CSV"
    emptied_file = "20240110.1.gkg.csv"
    initial_files = {
        redelivered_file: f"{make_event_line(actiongeo_countrycode='BB')}\n{make_event_line()}\nshort",
        "20240110.2.export.CSV": make_event_line(),
        "20240112.1.export.CSV": f"{make_event_line()}\ncut",
        emptied_file: "DATE\tTHEMES\tLOCATIONS\tTONE\n20240111\tTRADE;\t1#x#AA\t-2,0,0,0",
    }
    write_downloads(1, initial_files)
    event_date = date(2024, 1, 10)
    expected = [
        ("AA", event_date, 3, 1.0, 1.0, 0, None),
        ("BB", event_date, 1, 1.0, 1.0, 0, None),
    ]
    expected.append(("AA", date(2024, 1, 11), 0, None, None, 1, -2.0))
    assert_rows(daily_feeds.run_daily_feeds(spark, *paths), expected)
    bronze = MergeTable(spark, f"{tmp_path}/job/bronze/events", "file_name string")
    initial_folders = set(bronze.live_folders())
    original_replace_files = daily_feeds._replace_files

    def fail_on_file_sums_write(rows, files, path, partition):
        if path.endswith("file_sums"):
            raise InterruptedError
        original_replace_files(rows, files, path, partition)

    write_downloads(
        2, {redelivered_file: make_event_line(goldsteinscale="7"), emptied_file: ""}
    )
    monkeypatch.setattr(daily_feeds, "_replace_files", fail_on_file_sums_write)
    with pytest.raises(StreamingQueryException):
        daily_feeds.run_daily_feeds(spark, *paths)
    monkeypatch.undo()
    assert_rows(
        daily_feeds.run_daily_feeds(spark, *paths),
        [("AA", event_date, 3, 3.0, 1.0, 0, None)],
    )
    assert (
        len(initial_folders) == 2
        and len(initial_folders & set(bronze.live_folders())) == 1
    )
    assert_rows(
        bronze.read(), [(name,) for name in initial_files if name != emptied_file]
    )
    quarantine = MergeTable(
        spark,
        f"{tmp_path}/job/quarantine",
        "file_name string, line string, reason string",
    )
    assert_rows(quarantine.read(), [("20240112.1.export.CSV", "cut", "bad_width")])


def land_articles(spark, base_dir, files: dict[str, bytes]):
    """Land the files through the daily job, and return their manifest rows."""
    downloads = [
        (n, f"{BASE_URL}{name}.zip", at(1), make_zip_archive((name, text)))
        for n, (name, text) in enumerate(files.items())
    ]
    write_rows(base_dir / "inbox" / "0.parquet", "feed_archives", downloads)
    land_new_downloads(spark, f"{base_dir}/inbox", f"{base_dir}/job")
    return landing_manifest(spark, f"{base_dir}/job/articles").read()


def test_small_daily_files_are_coalesced_into_few_tasks(spark, spark_conf, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    files = {f"20240110.{i}.gkg.csv": b"DATE\nd" for i in range(10 * parallelism)}
    landed_df = land_articles(spark, tmp_path, files).selectExpr(
        "*", "'articles' AS feed"
    )
    with spark_conf({"spark.sql.files.maxPartitionBytes": "8m"}):
        lines_df = daily_feeds._load_bronze(landed_df, "articles", f"{tmp_path}/job")
    assert_rows(
        lines_df.select("file_name", "article_date"), [(name, "d") for name in files]
    )
    assert len(lines_df.inputFiles()) <= parallelism


@pytest.mark.parametrize("piece_bytes", [1, 7])
def test_manifest_load_matches_full_load_for_any_split_size(
    spark, monkeypatch, tmp_path, piece_bytes
):
    files = {
        "20240110.a:%41 #?é.gkg.csv": b"\xef\xbb\xbfTONE\tDATE\r\n\n\r\n1\t\xc3\xa9\r\nTONE\tDATE\n\t\na\rb\xff",
        "20240110.b.gkg.csv": b"\nDATE\nd\nd\n\xef\xbb\xbfd\n",
        "20240110.empty.gkg.csv": b"",
        "20240110.other.gkg.csv": b"DATE\nd",
    }
    file_filter = "file_name NOT LIKE '%other%'"
    landing_dir = f"{tmp_path}/job/articles"
    monkeypatch.setattr("newsgauge.sources.landing._PIECE_BYTES", piece_bytes)
    manifest_load_df = load_article_lines(
        spark,
        landing_dir,
        f"{tmp_path}/some",
        land_articles(spark, tmp_path, files).filter(file_filter),
    )
    full_load_df = load_article_files(spark, landing_dir, f"{tmp_path}/all").filter(
        file_filter
    )
    assert manifest_load_df.count() == full_load_df.count() == 7
    assert manifest_load_df.exceptAll(full_load_df).isEmpty()


def test_daily_landing_does_not_revert_to_older_download(spark, tmp_path):
    name = "20240110.1.export.CSV"
    url = f"{BASE_URL}{name}.zip"
    batches = [
        [
            (
                2,
                url,
                at(5),
                make_zip_archive((name, b"first"), (name, b"new"), ("notes.txt", b"")),
            )
        ],
        [
            (3, url, at(1), make_zip_archive((name, b"old"))),
            (4, url, at(6), make_zip_archive(("notes.txt", b""))),
            (5, url, at(7), None),
            (6, url, at(0) + timedelta(1), make_zip_archive((name, b"not due"))),
        ],
    ]
    for batch_id, downloads in enumerate(batches):
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet", "feed_archives", downloads
        )
        landed_df = land_new_downloads(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    assert_rows(landed_df, [("events", name, date(2024, 1, 10), 2, 3, md5(b"new"))])
    assert read_files(tmp_path / "job" / "events") == {name: b"new"}
    assert_rows(
        spark.read.parquet(f"{tmp_path}/job/failed").select("download_id"), [(4,), (5,)]
    )
