"""Landing archives, extraction, staging and CSV parsing against zipfile and csv."""

import csv
import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import types as T

from ballotflow.schema import BALLOT_COLUMNS, RAW_REQUIRED
from ballotflow.sources import archives, zipmembers, csvfiles

ROOT = "file:/landing/"
# Column order of a result file: the raw ballot row layout without source_file.
FILE_COLUMNS = [c for c in BALLOT_COLUMNS if c != "source_file"]
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def csv_bytes(rows: list[dict], columns=FILE_COLUMNS, line_end="\n") -> bytes:
    """Every value quoted, ';'-separated, ISO-8859-1, like the result files."""
    lines = [";".join(f'"{c}"' for c in columns)]
    for r in rows:
        lines.append(";".join("" if r.get(c) is None else '"' + r[c].replace('"', '""') + '"' for c in columns))
    return (line_end.join(lines) + line_end).encode("iso-8859-1")


def sample_rows(state: str, n: int) -> list[dict]:
    # Invented result rows; one municipality name holds a quoted ';'.
    return [
        {"ANO_ELEICAO": "2030", "NR_TURNO": "1", "SG_UF": state, "NM_MUNICIPIO": "SÃO; JOSÉ" if i == 0 else "VILA",
         "NR_ZONA": "1", "NR_SECAO": str(i), "NR_PARTIDO": "65", "SG_PARTIDO": "PA", "QT_APTOS": "300",
         "QT_COMPARECIMENTO": "240", "QT_ABSTENCOES": "60", "NM_VOTAVEL": "JOÃO", "QT_VOTOS": str(10 + i),
         "QT_ELEITORES_BIOMETRIA_NH": "", "CD_CARGO_PERGUNTA": "1"}
        for i in range(n)
    ]


@pytest.fixture(scope="module")
def objects():
    reordered = list(reversed(FILE_COLUMNS))
    return {
        "bweb_1t_AC_1.zip": zip_bytes({"bweb_1t_AC_1.csv": csv_bytes(sample_rows("AC", 3)), "bweb_1t_AC_1.pdf": b"%PDF"}),
        "bweb_1t_RR_2.zip": zip_bytes({"bweb_1t_RR_2.csv": csv_bytes(sample_rows("RR", 2), line_end="\r\n"), "leiame.txt": b"x"}),
        "with space.zip": zip_bytes({"espaco.csv": csv_bytes(sample_rows("AP", 1), columns=reordered)}),
        "p%20q.zip": zip_bytes({"pct.csv": csv_bytes(sample_rows("TO", 1))}),
        "são#1.zip": zip_bytes({"acento.csv": csv_bytes(sample_rows("PE", 1)), "sub/pasta.CSV": b"a"}),
        "dup_a.zip": zip_bytes({"same.csv": csv_bytes(sample_rows("SP", 1))}),
        "dup_b.zip": zip_bytes({"same.csv": csv_bytes(sample_rows("MG", 2))}),
        "escape.zip": zip_bytes({"../x.csv": b"bad", "/abs.csv": b"bad", "ok.csv": csv_bytes(sample_rows("SE", 1))}),
        "empty.zip": zip_bytes({}),
        # Made up for the test: a truncated archive, an empty object, and names
        # that listing must skip.
        "broken.zip": b"PK\x03\x04 truncated",
        "zero.zip": b"",
        "UPPER.ZIP": zip_bytes({"u.csv": b"a"}),
        "notes.txt": b"hello",
        "nested/x.zip": zip_bytes({"nested.csv": b"a"}),
        "noheader.zip": zip_bytes({"partial.csv": csv_bytes(sample_rows("AL", 1), columns=[c for c in FILE_COLUMNS if c != "CD_CARGO_PERGUNTA"])}),
    }


@pytest.fixture(scope="module")
def landing(spark, objects):
    t = dt.datetime(2030, 10, 7)
    rows = [(ROOT + name, t, len(data), data) for name, data in objects.items()]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_empty_listing_and_subfolders_only(landing):
    assert archives.list_files(landing.limit(0), ROOT).count() == 0
    assert archives.list_files(landing.where(landing.path.contains("antigos/")), ROOT).count() == 0


def test_unsafe_folder_entry_is_listed():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("../out/", "")
        z.writestr("inside/", "")
    assert [m["member"] for m in zipmembers.list_members("a.zip", buffer.getvalue())] == ["../out/"]


def test_storage_error_is_not_an_unreadable_archive(tmp_path):
    with pytest.raises(OSError):
        list(zipmembers.list_members(f"file:{tmp_path}/missing.zip", None))


def test_header_longer_than_a_read_buffer():
    buffer = io.BytesIO()
    names = [f"COLUMN_{i}" for i in range(20_000)]
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("wide.csv", ";".join(names) + "\n1\n")
    (_, _, _, header), = zipmembers.read_members("a.zip", buffer.getvalue(), ["wide.csv"], header_only=True)
    assert header == names


def test_list_files(landing, objects):
    got = sorted(r.path for r in archives.list_files(landing, ROOT).collect())
    want = sorted(ROOT + n for n, d in objects.items() if n.endswith(".zip") and "/" not in n and len(d) > 0)
    assert got == want
    capped = [r.path for r in archives.list_files(landing, ROOT, cap=3).collect()]
    assert capped == want[:3]
    everything = archives.list_files(landing, ROOT, "*").count()
    assert everything == sum(1 for n, d in objects.items() if "/" not in n and len(d) > 0)
    assert archives.list_files(landing, ROOT, "parquet").count() == 0


def brute_force_members(objects):
    """The kept members, by plain zipfile: last archive wins a repeated name."""
    kept = {}
    for name in sorted(objects):
        data = objects[name]
        if not name.endswith(".zip") or "/" in name or not data:
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(data))
        except zipfile.BadZipFile:
            continue
        for m in z.namelist():
            if m.endswith(".csv") and not m.startswith("/") and ".." not in m.split("/"):
                kept[m] = (ROOT + name, z.read(m))
    return kept


def test_extract_archives_byte_for_byte(landing, objects):
    got = {r.member: (r.archive, bytes(r.content), r.length) for r in archives.extract_archives(landing, ROOT).collect()}
    want = brute_force_members(objects)
    assert set(got) == set(want)
    for m, (archive, data) in want.items():
        assert got[m] == (archive, data, len(data))
    assert got["same.csv"][0] == ROOT + "dup_b.zip"


def test_unsafe_conflicts_unreadable(landing):
    unsafe = {(r.archive, r.member) for r in archives.unsafe_members(landing, ROOT).collect()}
    assert unsafe == {(ROOT + "escape.zip", "../x.csv"), (ROOT + "escape.zip", "/abs.csv")}
    conflicts = archives.member_name_conflicts(landing, ROOT).collect()
    assert [(r.member, list(r.archives), r.winner) for r in conflicts] == [
        ("same.csv", [ROOT + "dup_a.zip", ROOT + "dup_b.zip"], ROOT + "dup_b.zip")
    ]
    bad = [(r.path, r.length) for r in archives.unreadable_archives(landing, ROOT).collect()]
    assert bad == [(ROOT + "broken.zip", len(b"PK\x03\x04 truncated"))]


def test_stage_scan_round_trip(spark, landing, objects, scratch):
    raw = os.path.join(scratch, "raw")
    manifest = archives.stage_landing(spark, landing, ROOT, raw)
    want = brute_force_members(objects)
    staged = {r.member: (r.archive, r.length) for r in manifest.collect()}
    assert staged == {m: (a, len(d)) for m, (a, d) in want.items()}
    for m, (_, data) in want.items():
        with open(os.path.join(raw, m), "rb") as f:
            assert f.read() == data

    skipped = {(r.archive.rsplit("/", 1)[1], r.member, r.reason) for r in
               spark.read.parquet(os.path.join(raw, "_manifest_skipped")).collect()}
    assert skipped == {
        ("broken.zip", None, "unreadable archive"),
        ("escape.zip", "../x.csv", "unsafe name"),
        ("escape.zip", "/abs.csv", "unsafe name"),
        ("dup_a.zip", "same.csv", "superseded by " + ROOT + "dup_b.zip"),
    }
    report = os.path.join(scratch, "headers")
    rows = csvfiles.csv_scan(spark, raw, manifest, report_folder=report)
    missing = [(r.member, list(r.missing)) for r in spark.read.parquet(report).collect()]
    assert missing == [("partial.csv", ["CD_CARGO_PERGUNTA"])]
    assert rows.columns == ["source_file", *RAW_REQUIRED]
    got = sorted(tuple(r) for r in rows.collect())
    expected = []
    for m, (_, data) in want.items():
        reader = csv.reader(io.StringIO(data.decode("iso-8859-1"), newline=""), delimiter=";")
        header = next(reader)
        if not set(RAW_REQUIRED) <= set(header):
            continue
        for fields in reader:
            if not fields:
                continue
            rec = dict(zip(header, fields))
            expected.append(tuple([m] + [rec[c] if rec[c] != "" else None for c in RAW_REQUIRED]))
    assert got == sorted(expected)
    names = {r.NM_MUNICIPIO for r in rows.collect()}
    assert "SÃO; JOSÉ" in names
    assert rows.where("source_file = 'partial.csv'").count() == 0


def test_validate_headers(landing):
    members = archives.extract_members(landing, ROOT, header_only=True)
    got = {r.member: (list(r.missing), r.reordered) for r in csvfiles.validate_csv_headers(members).collect()}
    assert got["espaco.csv"] == ([], True)
    assert got["bweb_1t_AC_1.csv"] == ([], False)
    assert got["partial.csv"] == (["CD_CARGO_PERGUNTA"], False)


def test_archives_opened_by_path(spark, objects, scratch):
    """A binaryFile listing without the bytes: tasks open each archive from storage."""
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name in ("bweb_1t_AC_1.zip", "with space.zip", "são#1.zip", "broken.zip"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(objects[name])
    listing = spark.read.format("binaryFile").load(folder).select("path", "length", "modificationTime")
    root = f"file:{folder}/"
    got = {r.member: bytes(r.content) for r in archives.extract_archives(listing, root).collect()}
    want = {m: d for m, (_, d) in brute_force_members({n: objects[n] for n in (
        "bweb_1t_AC_1.zip", "with space.zip", "são#1.zip", "broken.zip")}).items()}
    assert got == want
    assert [r.path.rsplit("/", 1)[1] for r in archives.unreadable_archives(listing, root).collect()] == ["broken.zip"]


def test_listing_has_no_cap_by_default(spark):
    t = dt.datetime(2030, 10, 7)
    rows = [(f"{ROOT}bweb_1t_AC_{i:03d}.zip", t, 10, b"x" * 10) for i in range(101)]
    rows.append((f"{ROOT}antigos/bweb_1t_AC_old.zip", t, 10, b"x" * 10))
    listing = spark.createDataFrame(rows, LANDING_SCHEMA)
    assert archives.list_files(listing, ROOT).count() == 101
    assert archives.list_files(listing, ROOT, cap=100).count() == 100
    empty = listing.where("false")
    assert archives.list_files(empty, ROOT).count() == 0
