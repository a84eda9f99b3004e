"""Meanings are learnt from clear mentions and tried on names whose meaning the test knows."""

import random

from feedlens.operators.disambiguation import entity_disambiguation, named_places
from feedlens.operators.posts import valid_post_rows
from tests.helpers import fetch_rows, listing, log_df, post

CODE = [f"code{i}" for i in range(40)]
TRAVEL = [f"travel{i}" for i in range(40)]
PLAIN = [f"plain{i}" for i in range(200)]


def sentence(pick, company, name):
    """Made-up words: most belong to the company that the meaning keeps."""
    words = [pick.choice(company if pick.random() < 0.6 else PLAIN) for _ in range(12)]
    words[6] = name
    return " ".join(words)


def test_context_beats_the_most_frequent_meaning(spark):
    pick = random.Random(11)
    dictionary = [("Language", "Rust"), ("Language", "Python"), ("Place", "Paris"), ("Place", "Rome"), ("Language", "Java"), ("Place", "Java"), ("Language", "Gleam")]
    posts, truth = [], []
    for _ in range(300):
        posts += [post("t", sentence(pick, CODE, pick.choice(["Rust,", "Python"]))), post("t", sentence(pick, TRAVEL, pick.choice(["Paris", "(Rome)"])))]
        posts.append(post("t", sentence(pick, PLAIN, "the")))
    for _ in range(200):
        name, company, meaning = pick.choice([("Java!", CODE, "Language"), ("Java", TRAVEL, "Place"), ("gleam", CODE, "Language"), ("gleam", PLAIN, "word")])
        truth.append((name.strip("!"), meaning))
        posts.append(post("t", sentence(pick, company, name)))
    log = log_df(spark, fetch_rows([listing(*posts)]) * 2)
    names = spark.createDataFrame(dictionary, "entity_type string, entity_name string")
    rows = entity_disambiguation(valid_post_rows(log), names).collect()
    found = {r.post_pos - 900: r.meaning for r in rows}
    assert len(rows) == len(found) == 200 and all(r.margin >= 0 for r in rows)
    right = sum(found[i] == meaning for i, (_, meaning) in enumerate(truth))
    frequent = sum(max(sum(t == (name, m) for t in truth) for m in ("Language", "Place", "word")) for name in {n for n, _ in truth})
    assert right > 180 > frequent


def test_no_ambiguous_names(spark):
    log = log_df(spark, fetch_rows([listing(post("Rust", "Rust is fine"))]))
    names = spark.createDataFrame([("Language", "Rust")], "entity_type string, entity_name string")
    assert entity_disambiguation(valid_post_rows(log), names).collect() == []
    assert entity_disambiguation(valid_post_rows(log), names.limit(0)).collect() == []


def test_only_names_get_the_words_near_them(spark):
    log = log_df(spark, fetch_rows([listing(post("t", "all about Java"))]))
    names = spark.createDataFrame([("Language", "Java")], "entity_type string, entity_name string")
    plan = named_places(valid_post_rows(log), names)._jdf.queryExecution().optimizedPlan().toString()
    assert "slice(" in plan.split("Join")[0] and "slice(" not in plan.split("Join")[1]
