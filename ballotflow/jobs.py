"""One entry per report: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as Parquet
(``ballot_rows.parquet``, ``landing_objects.parquet``, ``office_codes.parquet``).
Each function loads what its report reads and returns the report's lazy
DataFrame; jobs that must write tables do so below the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotflow.plans import anomalies, clusters, deputies, estimates, lead, offices, quality, sketches, stations, timing, turnout, winners
from ballotflow.plans import indicators as I
from ballotflow.sources import archives, csvfiles, store
from ballotflow.tables import WIDE_ROWS, read_table, run_folder, settings


def _ballots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ballot_rows")


def _offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "office_codes")


def runoff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and runoff choice: votes and shares in both rounds and the change in each."""
    return I.runoff_report(_ballots(spark, tables_dir))


def runoff_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choices with a round-2 row: the finalists plus blank and spoiled ballots."""
    return I.runoff_choices(_ballots(spark, tables_dir))


def round1_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-1 votes per state for finalists, blank and spoiled ballots."""
    return I.round1_votes(_ballots(spark, tables_dir))


def round2_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-2 votes per state and choice."""
    return I.round2_votes(_ballots(spark, tables_dir))


def round1_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-1 shares per state, finalists, blank and spoiled making up 100 percent."""
    return I.round1_share(_ballots(spark, tables_dir))


def round2_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-2 shares per state and choice."""
    return I.round2_share(_ballots(spark, tables_dir))


def vote_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes in both rounds and their change per state and runoff choice."""
    return I.vote_swing(_ballots(spark, tables_dir))


def share_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares in both rounds and their change in points per state and runoff choice."""
    return I.share_swing(_ballots(spark, tables_dir))


def runoff_report_all_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report with every office mixed in, as without an office filter."""
    return I.runoff_report_all_offices(_ballots(spark, tables_dir))


def governor_runoff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report of the governor race."""
    return I.governor_runoff_report(_ballots(spark, tables_dir))


def runoff_report_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report per municipality."""
    return I.runoff_report_by_municipality(_ballots(spark, tables_dir))


def runoff_report_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report per electoral zone."""
    return I.runoff_report_by_zone(_ballots(spark, tables_dir))


def runoff_report_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report per polling station."""
    return I.runoff_report_by_station(_ballots(spark, tables_dir))


def runoff_report_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report after dropping exact repeats and superseded bulletins."""
    return I.runoff_report_deduplicated(_ballots(spark, tables_dir))


def runoff_report_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report for the whole electorate, with bigint sums."""
    return I.runoff_report_national(_ballots(spark, tables_dir))


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round and state, the vote totals the shares are taken over."""
    return I.region_totals(_ballots(spark, tables_dir))


def tally_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presidential votes by round, state and choice, every choice included."""
    return I.tally_votes(_ballots(spark, tables_dir))


def top_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 state and choice pairs with the largest share gain."""
    return I.top_swings(_ballots(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows of the final report in state and choice order."""
    return I.preview_rows(_ballots(spark, tables_dir))


def one_round_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and choice pairs that count in one round only."""
    return I.one_round_choices(_ballots(spark, tables_dir))


def share_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round and state, how far the published shares are from 100 percent."""
    return I.share_total_check(_ballots(spark, tables_dir))


def round1_share_all_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-1 share of every choice per state, out of all round-1 votes."""
    return I.round1_share_all_candidates(_ballots(spark, tables_dir))


def candidate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National round-1 ranking of every choice with its share."""
    return I.candidate_ranking(_ballots(spark, tables_dir))


def count_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unreadable and negative values per numeric raw column."""
    return quality.count_parse_failures(_ballots(spark, tables_dir))


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return quality.repeated_rows(_ballots(spark, tables_dir))


def resent_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station rounds whose bulletin arrived in more than one file."""
    return quality.resent_bulletins(_ballots(spark, tables_dir))



def station_count_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station rounds whose rows disagree on eligible, present or absent counts."""
    return quality.station_count_conflicts(_ballots(spark, tables_dir))


def bulletin_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulletins whose votes do not add up to the voters present."""
    return quality.bulletin_consistency(_ballots(spark, tables_dir))


def invalid_bulletin_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulletins with unreadable or impossible opening, closing or receipt times."""
    return quality.invalid_bulletin_times(_ballots(spark, tables_dir))


def turnout_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible voters, turnout and abstention per state and round."""
    return turnout.turnout_by_state(_ballots(spark, tables_dir))


def turnout_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible voters, turnout and abstention per municipality and round."""
    return turnout.turnout_by_municipality(_ballots(spark, tables_dir))


def abstention_change_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstention rate per state in both rounds and its change."""
    return turnout.abstention_change_by_state(_ballots(spark, tables_dir))


def blank_spoiled_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank and spoiled ballots per state and round, as counts and shares."""
    return turnout.blank_spoiled_rates(_ballots(spark, tables_dir))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of reporting stations per state and round."""
    return turnout.approx_distinct_stations(_ballots(spark, tables_dir))


def approx_turnout_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of station turnout per state and round."""
    return turnout.approx_turnout_quantiles(_ballots(spark, tables_dir))


def turnout_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and turnout quantiles per state and round, merged from stored sketches of each zone and hour."""
    path = run_folder(spark, "turnout-sketches")
    sketches.station_sketches(_ballots(spark, tables_dir)).write.parquet(path)
    return sketches.turnout_from_sketches(spark.read.parquet(path))


def state_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader and runner-up per state and round, with the margin."""
    return winners.state_winners(_ballots(spark, tables_dir))


def municipality_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader and runner-up per municipality and round, with the margin."""
    return winners.municipality_winners(_ballots(spark, tables_dir))


def top_municipality_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 municipality and choice pairs with the largest share gain."""
    return winners.top_municipality_swings(_ballots(spark, tables_dir))


def reporting_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reporting per state, round and hour of receipt, with running totals."""
    return timing.reporting_progress(_ballots(spark, tables_dir))


def receipt_delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from closing to receipt per state and round, and late stations."""
    return timing.receipt_delay_by_state(_ballots(spark, tables_dir))


def late_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose bulletin arrived more than 24 hours after closing."""
    return timing.late_bulletins(_ballots(spark, tables_dir))


def round_share_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and finalist, the line from round-1 to round-2 station shares."""
    return estimates.round_share_regression(_ballots(spark, tables_dir))


def sampled_runoff_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rounds' votes and shares estimated from a 10 percent station sample."""
    return estimates.sampled_runoff_estimate(_ballots(spark, tables_dir))


def party_votes_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per office, round, state and party."""
    return offices.party_votes_by_state(_ballots(spark, tables_dir))


def votes_by_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and rows per office, round and state, labelled from the office lookup."""
    return offices.votes_by_office(_ballots(spark, tables_dir), _offices(spark, tables_dir))



# ---------------------------------------------------------------------------
# Landing archives, CSV parsing and storage. Folders written by a job are fresh
# folders below the session's shared checkpoint folder.

#: The folder whose listing the table ``landing_objects`` holds.
LANDING_FOLDER = "file:/data/landing/"


def _landing(spark: SparkSession, tables_dir: str, folder: str = LANDING_FOLDER) -> tuple[DataFrame, str]:
    return read_table(spark, tables_dir, "landing_objects"), folder


def list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP objects directly in the landing folder."""
    landing, folder = _landing(spark, tables_dir)
    return archives.list_files(landing, folder, "zip")


def extract_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept CSV members of the landing archives, byte for byte."""
    landing, folder = _landing(spark, tables_dir)
    return archives.extract_archives(landing, folder)


def unsafe_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members whose names would write outside the raw folder."""
    landing, folder = _landing(spark, tables_dir)
    return archives.unsafe_members(landing, folder)


def member_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member names held by several archives, and the winning archive."""
    landing, folder = _landing(spark, tables_dir)
    return archives.member_name_conflicts(landing, folder)


def unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing archives that do not open as ZIP files."""
    landing, folder = _landing(spark, tables_dir)
    return archives.unreadable_archives(landing, folder)


def validate_csv_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every kept CSV member."""
    landing, folder = _landing(spark, tables_dir)
    members = archives.extract_members(landing, folder, header_only=True)
    return csvfiles.validate_csv_headers(members)


def _staged(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    landing, folder = _landing(spark, tables_dir)
    raw = run_folder(spark, "raw")
    return raw, archives.stage_landing(spark, landing, folder, raw)


def stage_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies the kept CSV members to a raw folder; returns the manifest."""
    _, manifest = _staged(spark, tables_dir)
    return manifest.select("archive", "member", "length")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages the landing archives and parses their CSV members by header name."""
    raw, manifest = _staged(spark, tables_dir)
    return csvfiles.csv_scan(spark, raw, manifest, report_folder=f"{raw}/_manifest_headers")


def ingest_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed presidential fact table and returns it as stored."""
    folder = run_folder(spark, "fact")
    store.write_fact(_ballots(spark, tables_dir), folder, "overwrite")
    return store.read_parquet(spark, folder)


def publish_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the fact table and the eight indicator tables; returns row counts."""
    root = run_folder(spark, "results")
    return store.publish_results(spark, _ballots(spark, tables_dir), root, "overwrite")


def publish_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes everything from the landing archives; returns what each archive contributed."""
    landing, folder = _landing(spark, tables_dir)
    return store.publish_from_landing(spark, landing, folder, run_folder(spark, "raw"), run_folder(spark, "results"), "overwrite")


def archives_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing archives -> raw CSV -> fact table -> published tables -> final report."""
    raw, manifest = _staged(spark, tables_dir)
    rows = csvfiles.csv_scan(spark, raw, manifest, report_folder=f"{raw}/_manifest_headers")
    root = run_folder(spark, "results")
    store.publish_results(spark, rows, root, "overwrite")
    return store.report_from_fact(store.read_parquet(spark, f"{root}/fact"))


def latest_bulletin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated rows, written as a table and read back."""
    folder = run_folder(spark, "latest")
    with settings(spark, WIDE_ROWS):
        store.write_parquet(quality.latest_bulletin_rows(_ballots(spark, tables_dir)), folder, "overwrite")
    return store.read_parquet(spark, folder)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the quarantine and valid tables in one pass; returns the quarantine table."""
    folder = run_folder(spark, "quarantine")
    bad, _ = quality.split_bad_rows(_ballots(spark, tables_dir), _offices(spark, tables_dir), folder)
    return store.read_parquet(spark, bad)


def vote_transfer_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the estimated flow of round-1 voters to round-2 choices."""
    return estimates.vote_transfer_matrix(_ballots(spark, tables_dir))


def anomalous_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station measures far from their municipality's median, flagged for review."""
    return anomalies.anomalous_stations(_ballots(spark, tables_dir))


def abstention_change_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstention rate per municipality in both rounds and its change."""
    return turnout.abstention_change_by_municipality(_ballots(spark, tables_dir))


def turnout_change_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnout per electoral zone in both rounds and its change."""
    return turnout.turnout_change_by_zone(_ballots(spark, tables_dir))


def runoff_report_by_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final report of every office with a second round, keyed by office."""
    return I.runoff_report_by_office(_ballots(spark, tables_dir))


def split_ticket_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's share for president against its share for governor, per municipality."""
    return offices.split_ticket_by_municipality(_ballots(spark, tables_dir))


def count_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national presidential count after each hour of receipts."""
    return timing.count_timeline(_ballots(spark, tables_dir))


def projected_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national result of the presidential runoff, projected from the first hour of bulletins."""
    return stations.projected_result(_ballots(spark, tables_dir))


def station_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station with both rounds, written as a table and read back."""
    folder = run_folder(spark, "station-panel")
    store.write_parquet(stations.station_panel(_ballots(spark, tables_dir)), folder, "overwrite")
    return store.read_parquet(spark, folder)


def missing_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that reported in one presidential round only, and where they were merged into."""
    return stations.missing_bulletins(_ballots(spark, tables_dir))


def projection_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sure the projected result is: each share's margin of error."""
    return stations.projection_margins(_ballots(spark, tables_dir))


def lead_at_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who led the national count before and after each bulletin."""
    return lead.lead_at_receipt(_ballots(spark, tables_dir))


def elected_deputies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The federal deputies elected in each state, eight seats each."""
    return deputies.elected_deputies(_ballots(spark, tables_dir))


def municipality_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities in five groups with similar round-1 votes."""
    return clusters.municipality_clusters(_ballots(spark, tables_dir))
