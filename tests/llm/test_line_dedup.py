import random
import re

import pytest

from tests.llm.support import (
    WORD,
    mutate_text,
    create_corpus_df,
    random_text,
    read_rows,
    with_clashing_columns,
    random_words,
)
from tests.support import collect_tuples
from valuerank.llm.line_dedup import deduplicated_lines, remove_repeated_lines
from valuerank.scratch import Workspace


def brute_force_line_dedup(documents, percent=80):
    seen_token_sets, results = set(), []
    for doc_id, text in sorted(documents):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_index, line in enumerate(lines):
            tokens = frozenset(WORD.findall(line.lower()))
            overlaps = ((len(tokens & other), len(other)) for other in seen_token_sets)
            if tokens and (
                tokens in seen_token_sets
                or any(
                    100 * n >= percent * (len(tokens) + size - n)
                    for n, size in overlaps
                )
            ):
                removed.append(line_index)
            seen_token_sets.add(tokens)
        removed_set = set(removed)
        deduped_text = text and "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_set
        )
        results.append((doc_id, deduped_text, len(lines), removed))
    return results


@pytest.mark.parametrize("percent", [80, 45])
def test_matches_brute_force_on_dense_clusters_boundaries_and_edge_cases(
    cluster_like, percent
):
    base_line = random_text(1, 30)
    words = random_words(2, 400)
    long_line = random_text(3, 60_000)
    lines = [
        *(mutate_text(base_line, seed, seed % 7) for seed in range(200)),
        *(random_text(seed, 3 + seed % 9, vocabulary=14) for seed in range(300)),
        *(
            " ".join(words[:size])
            for size in (4, 5, 16, 20, 51, 52, 64, 65, 79, 80, 100, 125, 157, 256, 320)
        ),
        *(mutate_text(" ".join(words), seed, 45 + seed) for seed in range(8)),
        *["Read more"] * 400,
        *(
            "",
            " ",
            "",
            "READ\tmore\r",
            "more  read read",
            "Été",
            "été",
            "a b",
            "a b",
            long_line,
            mutate_text(long_line, 0, 500),
        ),
    ]
    random.Random(0).shuffle(lines)
    documents = [(7 * index - 99, "\n".join(lines[index::60])) for index in range(60)]
    documents += [(1, None), (2, ""), (3, "\n"), (10**18, "again\n" * 30_000)]
    result_df = remove_repeated_lines(
        create_corpus_df(cluster_like, "documents", documents).select("doc_id", "text"),
        percent,
    )
    assert sorted(collect_tuples(result_df)) == brute_force_line_dedup(
        documents, percent
    )


def test_query_matches_brute_force_without_python_udfs(spark, small_dir, capsys):
    result_df = deduplicated_lines(spark, small_dir)
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    ]
    assert sorted(collect_tuples(result_df)) == brute_force_line_dedup(documents)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_semi_join_plan_reuses_exchange_and_excludes_word_frequencies(
    cluster_like, monkeypatch, capsys
):
    original_save = Workspace.save

    def explain_candidates_and_save(workspace, df, **options):
        if df.columns == [
            "id",
            "bits",
            "half_bits",
            "size_and_position",
            "token",
            "place",
        ]:
            df.collect()
            df.explain()
        return original_save(workspace, df, **options)

    monkeypatch.setattr(Workspace, "save", explain_candidates_and_save)
    documents = [(1, "a b c d e\nf"), (2, "a b c d e g\nh")]
    result_df = remove_repeated_lines(
        create_corpus_df(cluster_like, "documents", documents).select("doc_id", "text")
    )
    assert sorted(collect_tuples(result_df)) == brute_force_line_dedup(documents)
    plans = capsys.readouterr().out
    assert "ReusedExchange" in plans and len(plans) < 50_000
    assert not re.search(r"Project .* AS levels#", plans)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a b\nc d\nc d"),
        (1, "a b\nc d\nc d"),
        (None, "a b"),
        (2, "e\nf"),
        (2, "e\ng"),
    ]
    documents = with_clashing_columns(create_corpus_df(spark, "documents", rows))
    result_df = remove_repeated_lines(documents)
    assert result_df.columns == [*documents.columns, "n_lines", "removed_lines"]
    texts = [row.text for row in result_df.orderBy("doc_id", "text").collect()]
    assert texts in (
        ["a b", "c d", "c d", "e\nf", "g"],
        ["a b", "c d", "c d", "e\ng", "f"],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_corpus_df(spark, "documents", [])).isEmpty()
