"""The publishing application, on archives and on a table, and its rerun after a stop."""

import os
import subprocess
import sys
import zipfile
from pathlib import Path

import pytest

from ballotflow.schema import PUBLISHED_TABLES, RAW_REQUIRED
from ballotflow.sources import archives, csvfiles, store
from tests.rows import DEFAULTS, ballots, edge_rows


def _line(**fields) -> str:
    """An invented ballot line."""
    row = DEFAULTS | {"NR_TURNO": "1", "SG_UF": "AC", "CD_CARGO_PERGUNTA": "1", "NM_VOTAVEL": "ANA", "QT_VOTOS": "5"} | fields
    return ";".join(row[c] for c in RAW_REQUIRED)


def test_members_with_hidden_names_and_odd_line_ends(spark, tmp_path):
    landing, raw = tmp_path / "landing", tmp_path / "raw folder"
    landing.mkdir()
    header = ";".join(RAW_REQUIRED)
    texts = {
        "_u.csv": f"{header}\r\n{_line()}\r\n",
        ".dot.csv": f"{header}\n{_line(NM_VOTAVEL='A\rB')}\n",
        "sub/_v.csv": header + "\r\n" + _line(**{RAW_REQUIRED[-1]: '"1"'}) + "\r\n",
        "n.csv": f"{header}\n{_line()}",
    }
    with zipfile.ZipFile(landing / "a.zip", "w") as z:
        for name, text in texts.items():
            z.writestr(name, text.encode("iso-8859-1"))
    listing, folder = archives.landing_listing(spark, str(landing))
    manifest = archives.stage_landing(spark, listing, folder, str(raw))
    assert {r.member for r in manifest.collect()} == set(texts)
    assert all((raw / name).read_bytes() == text.encode("iso-8859-1") for name, text in texts.items())
    rows = {r.source_file: r for r in csvfiles.csv_scan(spark, str(raw), manifest).collect()}
    assert set(rows) == set(texts)
    assert rows[".dot.csv"].NM_VOTAVEL == "A\rB"
    assert {r[RAW_REQUIRED[-1]] for r in rows.values()} == {"1"}


def test_listing_of_an_empty_folder_is_empty(spark, tmp_path):
    listing, folder = archives.landing_listing(spark, str(tmp_path))
    assert archives.list_files(listing, folder).count() == 0


def test_application_goes_on_after_a_stopped_write(spark, tmp_path):
    table, output = str(tmp_path / "ballots"), tmp_path / "results"
    ballots(spark, edge_rows()).write.parquet(table)
    (output / "fact" / "_temporary" / "0").mkdir(parents=True)  # what a write leaves that is stopped before its commit
    root = str(Path(store.__file__).parents[2])
    command = [sys.executable, "-m", "ballotflow.publish", "--table", table, "--mode", "ignore", str(output)]
    settings = f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={tmp_path}/shared --master local[2] pyspark-shell"
    run = subprocess.run(command, cwd=root, env=os.environ | {"PYSPARK_SUBMIT_ARGS": settings}, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    counts = {t: spark.read.parquet(f"{output}/{t}").count() for t in PUBLISHED_TABLES}
    assert counts["fact"] == 28 and counts["tabela_final"] == 10


@pytest.mark.parametrize("partitions", [(), ("part",)])
def test_ignore_completes_a_dataset_whose_files_were_being_moved(spark, tmp_path, partitions):
    rows = spark.range(40, numPartitions=4).selectExpr("id", "id % 2 as part")
    folder = tmp_path / "t"
    rows.write.partitionBy(*partitions).parquet(str(folder))
    # What a stop leaves: one task's files aren't moved yet, and the dataset isn't marked as complete.
    (folder / "_SUCCESS").unlink()
    for file in list(folder.rglob("part-00002*.parquet")):
        back = folder / "_temporary" / "0" / "task_000002" / file.relative_to(folder)
        back.parent.mkdir(parents=True, exist_ok=True)
        file.rename(back)
    assert spark.read.parquet(str(folder)).count() == 30
    store.write_parquet(spark.range(7), str(folder), "ignore")
    assert sorted(r.id for r in spark.read.parquet(str(folder)).collect()) == list(range(40))
    assert (folder / "_SUCCESS").exists()


def _archive(folder: Path, name: str, members: dict[str, str]) -> None:
    with zipfile.ZipFile(folder / name, "w") as z:
        for member, text in members.items():
            z.writestr(member, text.encode("iso-8859-1"))


def test_lines_of_white_space_short_lines_and_clashing_headers(spark, tmp_path):
    landing, raw = tmp_path / "landing", tmp_path / "raw"
    landing.mkdir()
    header = ";".join(RAW_REQUIRED)
    _archive(landing, "a.zip", {
        "blank.csv": f"{header}\n{_line()}\n \t\n\n  ",
        "crlf.csv": f"{header}\r\n\r\n \r\n2030;1;AC\r\n{_line()}\r\n",
        "case.csv": f"qt_votos;{header};QT_VOTOS;Sg_uf;\n99;{_line()};98;XX;\n",
    })
    listing, folder = archives.landing_listing(spark, str(landing))
    manifest = archives.stage_landing(spark, listing, folder, str(raw))
    assert {r.member: r.blank_lines for r in manifest.collect()} == {"blank.csv": True, "crlf.csv": True, "case.csv": False}
    for known in (manifest, manifest.drop("blank_lines")):
        got = sorted(((r.source_file, r.ANO_ELEICAO, r.SG_UF, r.QT_VOTOS) for r in csvfiles.csv_scan(spark, str(raw), known).collect()), key=str)
        year = DEFAULTS["ANO_ELEICAO"]
        assert got == sorted([("blank.csv", year, "AC", "5"), ("blank.csv", " \t", None, None), ("blank.csv", "  ", None, None),
                              ("crlf.csv", " ", None, None), ("crlf.csv", "2030", "AC", None), ("crlf.csv", year, "AC", "5"), ("case.csv", year, "AC", "5")], key=str)


def test_account_of_each_archive(spark, tmp_path):
    landing, raw, output = tmp_path / "landing", tmp_path / "raw", tmp_path / "out"
    landing.mkdir()

    def publish():
        listing, folder = archives.landing_listing(spark, str(landing))
        found = store.publish_from_landing(spark, listing, folder, str(raw), str(output))
        return {r.archive.rpartition("/")[2]: tuple(r)[1:] for r in found.collect()}

    assert publish() == {} and spark.read.parquet(str(output / "fact")).count() == 0
    assert all(spark.read.parquet(str(output / t)).columns for t in PUBLISHED_TABLES)
    header = ";".join(RAW_REQUIRED)
    _archive(landing, "a.zip", {"1.csv": f"{header}\n{_line()}\n{_line(CD_CARGO_PERGUNTA='3')}\n{_line(QT_VOTOS='-')}", "same.csv": f"{header}\n{_line()}"})
    _archive(landing, "b.zip", {"same.csv": f"{header}\n{_line(QT_VOTOS='7')}\n{_line(QT_VOTOS='7')}", "part.csv": f"SG_UF\nAC", "note.txt": "x"})
    _archive(landing, "c.zip", {})
    (landing / "d.zip").write_bytes(b"PK made up for the test: no archive")
    assert publish() == {"a.zip": (True, 1, 3, 2, 5), "b.zip": (True, 2, 2, 2, 14), "c.zip": (True, 0, 0, 0, 0), "d.zip": (False, 0, 0, 0, 0)}
    assert spark.read.parquet(str(output / "fact")).count() == 4
