from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    mutate_text,
    create_corpus_df,
    random_text,
    with_clashing_columns,
    random_words,
    write_data_dir,
)
from valuerank.scratch import materialize


def make_document(doc_id, text, source="large"):
    return doc_id, text, "en", source, len(text or "")


def wrap_words(words, words_per_line):
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    shared_words = random_words(100, 120)
    boilerplate = random_text(101, 12)
    clean_docs = [
        make_document(doc_id, wrap_words(random_words(doc_id, 120), 10 + 3 * doc_id))
        for doc_id in range(30)
    ]
    spam_docs = [make_document(doc_id, "BUY!!! " * 120) for doc_id in range(30, 50)]
    edge_cases = [
        make_document(50, f"{random_text(50, 99)}\n{boilerplate}"),
        make_document(
            51, f"{random_text(51, 99)}\n{mutate_text(boilerplate, 0, 1)}", None
        ),
        make_document(52, clean_docs[0][1]),
        make_document(53, wrap_words(shared_words, 20), None),
        make_document(54, wrap_words(shared_words, 60), None),
        make_document(55, None),
        clean_docs[1],
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(50)]
    data_dir = write_data_dir(
        tmp_path, documents=clean_docs + spam_docs + edge_cases, labels=labels
    )
    docs = input_df = with_clashing_columns(
        create_corpus_df(spark, "documents", clean_docs + spam_docs + edge_cases)
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        outputs.append(docs.collect())

    filtered, line_deduped, near_deduped, mixed, tokenized = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )
    assert set(filtered) == {*range(30), 50, 51, 52, 53, 54}
    assert filtered - line_deduped == {52: 1}
    assert [(row.text, row.n_chars) for row in outputs[1] if row.doc_id == 51] == [
        (random_text(51, 99), len(random_text(51, 99)))
    ]
    assert line_deduped - near_deduped == {54: 1, 1: 1}
    assert (mixed[51], mixed[53]) == (3, 3)
    assert set(mixed) < set(near_deduped)
    assert tokenized == mixed
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in outputs[-1])


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).isEmpty()
