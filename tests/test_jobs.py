"""Integration tests for jobs on real files: path handling, ordering, failures, reruns and cleanup."""

import gzip
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from linkloom import cli
from linkloom.jobs import ranking, tables
from linkloom.jobs.resumable import ResumableRanking
from linkloom.plans.scratch import CHECKPOINT_SETTING
from linkloom.sources.corpus import read_corpus, split_paths, write_corpus
from linkloom.sources.graphs import read_graph, read_graph_rows, read_updates
from linkloom.sources.rankings import read_rank_history, read_ranking, write_ranking
from linkloom.sources.tables import (
    CRAWL_LINKS,
    PAGE_EDITS,
    RANK_UPDATES,
    SAVED_GRAPH,
    WIKI_LINES,
)
from tests import brute_force, odd_tables
from tests.odd_tables import at, page
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    setting,
    read_edges,
    create_df,
)

LINES = [
    page("A", "[[B]] [[C#]]"),
    page("B", "[[C#]]"),
    page("C#", "[[A]] [[a####b]]"),
    page("x#!#!#\ty", "[[C#]]"),
    page('"D"', "[[C#]]"),
]
EDGES = [("A", "B"), ("A", "C#"), ("B", "C#"), ("C#", "A"), ("C#", "a####b")]
EDGES += [("x#!#!#\ty", "C#"), ('"D"', "C#")]

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def dump(tmp_path):
    """Write LINES across a file, a directory and a glob, and return the comma-separated input paths."""
    for name, line in zip(["one.txt", "folder/x", "folder/deep/y", "part-a"], LINES):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(line + "\r\n")
    (tmp_path / "in/part-b.gz").write_bytes(gzip.compress(LINES[4].encode()))
    (tmp_path / "in/part-c").write_text(page("Not listed", "[[A]]"))
    return f"{tmp_path}/in/one.txt,{tmp_path}/in/part-{{a,b.gz}},{tmp_path}/in/folder"


@pytest.fixture
def scratch(spark, tmp_path):
    (tmp_path / "scratch").mkdir()
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, CHECKPOINT_SETTING, str(tmp_path / "scratch")):
            yield tmp_path / "scratch"


def run(*args):
    return cli.main([str(arg) for arg in args])


def read_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def written_ranking(output_dir):
    text = "".join(path.read_text() for path in sorted(Path(output_dir).glob("part-*")))
    fields = (line.rpartition("\t") for line in text.split("\n")[:-1])
    return [(name, float(rank)) for name, _, rank in fields]


def check_ranking(output_dir, expected):
    rows = written_ranking(output_dir)
    assert rows == sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_same_rows(rows, expected.items())


def write_table(spark, rows, table, path):
    create_df(spark, rows, table.schema).write.parquet(str(path))
    return str(path)


def test_split_paths_preserves_commas_inside_glob_braces():
    assert split_paths("a,b{1,{2,3}}/c,d") == ["a", "b{1,{2,3}}/c", "d"]
    assert split_paths(["a,b"]) == ["a,b"]
    with pytest.raises(ValueError):
        split_paths("a,,b")


@pytest.mark.parametrize("missing", ["absent.txt", "absent-*"])
def test_read_corpus_raises_on_unmatched_path(spark, dump, tmp_path, missing):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_corpus(spark, f"{dump},{tmp_path}/{missing}")


def test_rank_dump_cleans_up_and_does_not_overwrite_output(
    spark, dump, scratch, tmp_path
):
    input_snapshot = read_files(tmp_path / "in")
    assert run("rank-dump", dump, tmp_path / "out") == 0
    check_ranking(tmp_path / "out", brute_force.ranks(EDGES))
    assert read_files(tmp_path / "in") == input_snapshot
    assert list(scratch.iterdir()) == []
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()

    output_snapshot = read_files(tmp_path / "out")
    assert run("rank-dump", dump, tmp_path / "out") == 1
    assert read_files(tmp_path / "out") == output_snapshot


def test_failed_ranking_leaves_no_output_or_scratch_files(
    spark, dump, scratch, tmp_path
):
    assert run("rank-dump", dump, tmp_path / "out", "--damping", 2) == 1
    assert not (tmp_path / "out").exists()
    assert list(scratch.iterdir()) == []


def test_concurrent_rankings_share_no_scratch_data(spark, dump, tmp_path):
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda n: ranking.rank_dump(spark, dump, f"{tmp_path}/{n}", n), (1, 6)
            )
        )
    for iterations in (1, 6):
        check_ranking(tmp_path / str(iterations), brute_force.ranks(EDGES, iterations))


def test_empty_dump_produces_empty_ranking(spark, tmp_path):
    (tmp_path / "empty.txt").touch()
    assert run("rank-dump", tmp_path / "empty.txt", tmp_path / "out") == 0
    assert written_ranking(tmp_path / "out") == []


@pytest.mark.parametrize("single_file", [False, True])
def test_ranking_order_is_preserved_across_files_and_splits(
    spark, tmp_path, single_file
):
    ranks = {
        f"{name}{n}": 10.0 ** (n % 30 - 9)
        for name in odd_tables.NAMES
        for n in range(60)
    }
    ranks_df = create_df(spark, ranks.items(), "page STRING, rank DOUBLE")
    output_dir = tmp_path / "out"
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_ranking(ranks_df, str(output_dir), single_file)
    assert len(list(output_dir.glob("part-*"))) == (1 if single_file else 8)
    check_ranking(output_dir, ranks)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        actual = sorted(
            collect_rows(read_ranking(spark, str(output_dir), numbered=True))
        )
    assert actual == [(n, *row) for n, row in enumerate(written_ranking(output_dir), 1)]


def test_chained_jobs_match_brute_force_ranking(spark, dump, tmp_path):
    graph_path = tmp_path / "graph"
    store_path = tmp_path / "store"
    assert run("build-graph", dump, graph_path) == 0
    assert run("build-graph", dump, graph_path) == 1
    graph_snapshot = read_files(graph_path)
    for i, input_path in enumerate([graph_path, store_path]):
        assert run("compute-updates", input_path, tmp_path / f"updates{i}") == 0
        assert (
            run("merge-updates", input_path, tmp_path / f"updates{i}", store_path) == 0
        )
    assert run("resume-ranking", store_path, tmp_path / "run", "--iterations", 2) == 0
    assert (
        run("export-ranking", tmp_path / "run/graph", tmp_path / "out", "--single-file")
        == 0
    )
    check_ranking(tmp_path / "out", brute_force.ranks(EDGES, iterations=4))
    assert read_files(graph_path) == graph_snapshot


@pytest.mark.parametrize("rank", [None, float("nan"), float("inf")])
def test_null_or_non_finite_rank_fails_job(spark, tmp_path, rank):
    graph_path = write_table(
        spark, [("A", 1.0, ["B"]), ("B", rank, [])], SAVED_GRAPH, tmp_path / "graph"
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="page 'B' has no readable rank"):
        ranking.compute_updates(spark, graph_path, str(tmp_path / "updates"))
    assert not (tmp_path / "updates/_SUCCESS").exists()
    # Treating the failed job's output as an empty table would reset every page to the base rank.
    assert (
        run("merge-updates", graph_path, tmp_path / "updates", tmp_path / "store") == 1
    )
    assert not (tmp_path / "store").exists()


def test_failed_merge_preserves_previous_graph_and_can_be_retried(spark, tmp_path):
    graph_path = write_table(
        spark, [("A", 1.0, ["B", "A"]), ("B", 2.0, [])], SAVED_GRAPH, tmp_path / "graph"
    )
    valid_path, invalid_path, corrected_path = (
        write_table(spark, [("A", rank)], RANK_UPDATES, tmp_path / f"updates-{rank}")
        for rank in (3.0, None, 4.0)
    )
    store_path = str(tmp_path / "store")
    ranking.merge_updates(spark, graph_path, valid_path, store_path)
    with pytest.raises(SPARK_EXCEPTIONS):
        ranking.merge_updates(spark, store_path, invalid_path, store_path)
    assert collect_by_key(read_graph(spark, store_path)) == {
        "A": (3.0, ["B", "A"]),
        "B": (1 - 0.85, []),
    }
    ranking.merge_updates(spark, store_path, corrected_path, store_path)
    assert collect_by_key(read_graph(spark, store_path))["A"] == (4.0, ["B", "A"])


def test_restart_resumes_from_last_completed_iteration(spark, dump, tmp_path):
    graph_path = str(tmp_path / "graph")
    run_dir = tmp_path / "run"
    ranking.build_graph(spark, dump, graph_path)
    ResumableRanking(spark, graph_path, str(run_dir)).advance_to(4)
    edges_snapshot = read_files(run_dir / "edges")
    graph_snapshot = read_files(graph_path)
    # Simulate the partial output of a run that crashed mid-write.
    partial_version_dir = run_dir / "ranks" / f"v00000005-{'0' * 32}"
    partial_version_dir.mkdir()
    (partial_version_dir / "part-00000.parquet").write_text("cut off")

    restarted_job = ResumableRanking(spark, graph_path, str(run_dir))
    assert restarted_job.finished_iterations() == 4
    restarted_job.finish()
    ranks_df = restarted_job.final_graph.read().select("page", "rank")
    assert collect_by_key(ranks_df) == pytest.approx(
        brute_force.ranks(EDGES), rel=1e-12
    )
    orphaned_dir, latest_dir = sorted((run_dir / "ranks").iterdir())
    assert (orphaned_dir, latest_dir.name[:10]) == (partial_version_dir, "v00000010-")
    assert (read_files(run_dir / "edges"), read_files(graph_path)) == (
        edges_snapshot,
        graph_snapshot,
    )

    run_snapshot = read_files(run_dir)
    ResumableRanking(spark, graph_path, str(run_dir)).finish()
    assert read_files(run_dir) == run_snapshot


def test_restart_rejects_different_graph_or_damping(spark, tmp_path):
    graph_path, other_graph_path = (
        write_table(spark, [("A", 1.0, [name])], SAVED_GRAPH, tmp_path / name)
        for name in "AB"
    )
    run_dir = str(tmp_path / "run")
    ResumableRanking(spark, graph_path, run_dir).finish(iterations=0)
    for args in [(other_graph_path, run_dir), (graph_path, run_dir, 0.5)]:
        with pytest.raises(ValueError, match="another graph or damping"):
            ResumableRanking(spark, *args)
    assert collect_rows(read_graph(spark, f"{run_dir}/graph")) == [("A", 1.0, ["A"])]


@pytest.mark.parametrize(
    ("kind", "row", "read"),
    [
        (SAVED_GRAPH, ("A", 1.0, []), read_graph),
        (RANK_UPDATES, ("A", 1.0), read_updates),
    ],
)
def test_rejects_partially_written_directory(spark, tmp_path, kind, row, read):
    pq.write_table(create_arrow_table([row], kind.schema), tmp_path / "part-0.parquet")
    with pytest.raises(ValueError, match="partly written"):
        read(spark, str(tmp_path))
    assert (
        collect_rows(read(spark, str(tmp_path), unmarked=True))
        == collect_rows(read(spark, f"{tmp_path}/part-*"))
        == [row]
    )
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(ValueError, match="partly written"):
        read(spark, str(tmp_path), unmarked=True)


def test_repeated_merges_retain_two_versions_and_list_superseded_external_versions(
    spark, tmp_path, capsys
):
    store_path = tmp_path / "store"
    updates_path = write_table(spark, [("A", 2.0)], RANK_UPDATES, tmp_path / "updates")
    external_version_dir = write_table(
        spark, [("A", 1.0, [])], SAVED_GRAPH, store_path / f"v00000000-{'0' * 32}"
    )
    for _ in range(4):
        ranking.merge_updates(spark, str(store_path), updates_path, str(store_path))
    assert sorted(path.name[:9] for path in store_path.iterdir()) == [
        "v00000000",
        "v00000003",
        "v00000004",
    ]
    assert run("list-superseded", store_path) == 0
    assert capsys.readouterr().out == f"file:{external_version_dir}\n"


def test_skewed_graph_is_built_ranked_and_edited_in_chunks(spark, hot_keys, tmp_path):
    edges = [("" if i % 3 == 0 else f"p{i % 50}", f"p{i % 41}") for i in range(600)]
    lines = [page(src, f"[[{dst}]]") for src, dst in edges] + [
        page("", "[[ ]]"),
        page("Blank", "[[ ]]"),
    ]
    (tmp_path / "dump").write_text("\n".join(lines))
    graph_path = tmp_path / "graph"
    store_path = tmp_path / "store"
    edited_path = str(tmp_path / "edited")
    assert run("build-graph", tmp_path / "dump", graph_path, "--chunk-links", 10) == 0
    assert (
        max(
            len(row[2]) for row in collect_rows(read_graph_rows(spark, str(graph_path)))
        )
        < 30
    )
    outlinks = {
        src: sorted(dst for edge_src, dst in edges if edge_src == src)
        for src, _ in edges
    } | {"Blank": []}
    assert collect_by_key(read_graph(spark, str(graph_path)).drop("rank")) == outlinks

    assert run("compute-updates", graph_path, tmp_path / "updates") == 0
    assert run("merge-updates", graph_path, tmp_path / "updates", store_path) == 0
    assert run("resume-ranking", store_path, tmp_path / "run", "--iterations", 1) == 0
    assert run("export-ranking", tmp_path / "run/graph", tmp_path / "out") == 0
    check_ranking(
        tmp_path / "out", brute_force.ranks([*edges, ("Blank", "")], iterations=2)
    )

    lines_path = write_table(
        spark,
        [(i, "dump", line) for i, line in enumerate(lines)],
        WIKI_LINES,
        tmp_path / "lines",
    )
    for edit_id, name in enumerate(["p1", ""], 1):
        edits_path = write_table(
            spark,
            [(edit_id, name, False, at(1), at(1), "[[new]]")],
            PAGE_EDITS,
            tmp_path / f"edits{edit_id}",
        )
        outlinks[name] = ["new"]
        assert (
            collect_by_key(
                tables.apply_edits(
                    spark, lines_path, edits_path, edited_path, chunk_links=10
                ).drop("change")
            )
            == outlinks
        )
        assert spark.read.parquet(f"{edited_path}/changes/v*").count() == edit_id


@pytest.mark.parametrize("tasks", [1, 7])
@pytest.mark.parametrize("columns", [["line"], ["dump_file", "line"]])
def test_corpus_round_trip_preserves_leading_byte_order_marks(
    spark, tmp_path, columns, tasks
):
    rows = [
        (n, f"file {n % 3}", "\ufeff" * (n % 4) + "x" * (n % 5)) for n in range(1, 41)
    ]
    lines_df = (
        spark.read.parquet(write_table(spark, rows, WIKI_LINES, tmp_path / "lines"))
        .coalesce(tasks)
        .select(columns)
    )
    write_corpus(lines_df, str(tmp_path / "text"))
    assert_same_rows(
        collect_rows(read_corpus(spark, str(tmp_path / "text")).select(columns)),
        collect_rows(lines_df),
    )


def test_ingest_report_includes_same_named_and_empty_files(spark, tmp_path):
    for name, text in {
        "2025-05/part-0": "a\n\n",
        "2025-06/part-0": "bcd\n",
        "2025-06/a b": "",
    }.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    input_glob = f"{tmp_path}/in/2025-0{{5,6}}/*"
    assert (
        run(
            "ingest-dump",
            input_glob,
            tmp_path / "lines",
            "--report",
            tmp_path / "report",
        )
        == 0
    )
    assert collect_by_key(spark.read.parquet(str(tmp_path / "report"))) == {
        "2025-05/part-0": (2, 1, 1, 1),
        "2025-06/part-0": (1, 0, 3, 3),
        "2025-06/a b": (0, 0, 0, 0),
    }


def test_backfill_overwrites_only_requested_month(spark, tmp_path):
    def write_crawl_links(name, january_src, february_src):
        observations = zip(
            [january_src, february_src], [at(5, month=1), at(5, month=2)]
        )
        rows = [
            (src, "home", 0, seen_at, date(2025, 3, 1)) for src, seen_at in observations
        ]
        return write_table(spark, rows, CRAWL_LINKS, tmp_path / name)

    history_path = tmp_path / "history"
    assert (
        run("backfill-history", write_crawl_links("first", "a", "b"), history_path) == 0
    )
    assert (
        run(
            "backfill-history",
            write_crawl_links("second", "x", "y"),
            history_path,
            "--months",
            "2025-02",
        )
        == 0
    )
    rows = collect_rows(read_rank_history(spark, str(history_path)))
    assert sorted((month.month, name) for month, name, _ in rows) == [
        (1, "a"),
        (2, "x"),
        (2, "y"),
    ]


def test_apply_edits_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    lines_path = WIKI_LINES.path_in(odd_dir)
    all_edits_path = PAGE_EDITS.path_in(odd_dir)
    single_batch_rows = collect_rows(
        tables.apply_edits(spark, lines_path, all_edits_path, str(tmp_path / "at once"))
    )
    edit_rows = odd_tables.ROWS[PAGE_EDITS]
    store_path = str(tmp_path / "store")
    tables.apply_edits(
        spark,
        lines_path,
        write_table(spark, edit_rows[:7], PAGE_EDITS, tmp_path / "early"),
        store_path,
    )
    for edits_path in (
        write_table(spark, edit_rows[7:], PAGE_EDITS, tmp_path / "late"),
        all_edits_path,
    ):
        assert_same_rows(
            collect_rows(tables.apply_edits(spark, lines_path, edits_path, store_path)),
            single_batch_rows,
        )


def test_ingested_lines_are_numbered_and_can_be_validated(spark, tmp_path):
    (tmp_path / "a b+.txt").write_text(page("A", "\t [[B]]") + "\n\n")
    (tmp_path / "c.txt").write_text(page("A", "[[open"))
    assert (
        run("ingest-dump", f"{tmp_path}/*.txt", tmp_path / "lines", "--numbered") == 0
    )
    report_df = tables.validate_dump(
        spark, str(tmp_path / "lines"), str(tmp_path / "review")
    )
    assert collect_by_key(report_df) == {
        2: ("a b+.txt", "", "", ["empty_line"]),
        3: ("c.txt", page("A", "[[open"), "A", ["repeated_title", "open_link"]),
    }


def test_dictionary_encoded_edges_decode_to_input(spark, odd_dir, tmp_path):
    dictionary_path = str(tmp_path / "dictionary")
    output_dir = str(tmp_path / "edges")
    encoded_df = tables.number_pages(
        spark, CRAWL_LINKS.path_in(odd_dir), dictionary_path, output_dir
    )
    name_by_id = collect_by_key(spark.read.parquet(dictionary_path))
    decoded_edges = [
        (name_by_id[src], name_by_id[dst])
        for src, dst, count in collect_rows(encoded_df)
        for _ in range(count)
    ]
    assert sorted(decoded_edges) == sorted(read_edges(odd_dir))


def test_pruning_writes_edges_between_retained_pages(spark, tmp_path):
    edges = [("a", "b"), ("a", "b"), ("b", "b"), ("b", "c"), ("c", "d"), ("a", None)]
    create_df(spark, edges, "src STRING, dst STRING").write.parquet(
        str(tmp_path / "links")
    )
    assert (
        run("prune-links", tmp_path / "links", tmp_path / "report", tmp_path / "kept")
        == 0
    )
    retained_edges_df = spark.read.parquet(str(tmp_path / "kept"))
    assert sorted(collect_rows(retained_edges_df)) == [("a", "b", 2), ("b", "b", 1)]


def test_run_query_resolves_query_by_name(spark, odd_dir, scratch, tmp_path):
    assert run("run-query", "export_ranking", odd_dir, tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(odd_tables.GRAPH)
    assert list(scratch.iterdir()) == []
    assert run("run-query", "no_such_query", odd_dir, tmp_path / "other") == 1


def test_rejects_link_table_missing_required_column(spark, tmp_path):
    create_df(spark, EDGES, "source STRING, dst STRING").write.parquet(
        str(tmp_path / "links")
    )
    with pytest.raises(ValueError, match="src"):
        ranking.rank_links(spark, str(tmp_path / "links"), str(tmp_path / "ranks"))
