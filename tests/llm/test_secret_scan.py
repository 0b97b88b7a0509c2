"""Tests for secret scanning and its random forest classifier. All credentials are synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_docs,
    sort_rows,
    random_text,
    collect_sorted,
)
from wardbook.llm.forest import train_forest
from wardbook.llm.rows import store
from wardbook.llm.secret_scan import (
    build_dictionary,
    find_candidates,
    scan_for_secrets,
    train_secret_model,
)


def make_candidate_example(doc_id: int) -> dict:
    """Build a text with one candidate. Each false positive differs from a secret in one respect."""
    rng = random.Random(doc_id)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
    )
    path, variable_name, candidate, is_secret = [
        ("app/main.py", "token", key, True),
        ("app/main.py", "api_key", key, True),
        ("tests/main.py", "token", key, False),
        ("app/main.py", "checksum", key, False),
        (
            "app/main.py",
            "token",
            "".join(map(str.title, rng.sample(VOCABULARY, 5))),
            False,
        ),
        ("app/main.py", "token", key[:7], False),
    ][doc_id % 6]
    text = f'{random_text(doc_id, doc_id % 30)} é {variable_name} = "{candidate}" {random_text(-doc_id, 9)}'
    return {
        "doc_id": doc_id,
        "text": text,
        "file": path,
        "value": candidate,
        "is_secret": is_secret,
    }


def test_random_forest_learns_xor(spark):
    features = {name: pmod(F.hash("id", lit(name)), lit(8)) for name in "abc"}
    label = (col("a") > 3) != (col("b") > 1)
    df = spark.range(3000).withColumns({**features, "draw": col("id")})
    df = df.withColumn("label", label)
    forest = train_forest(
        store(df.filter("id < 2000"), "examples"), list(features), 6, depth=5
    )
    is_correct = (forest.probability() > 0.5) == col("label")
    assert df.filter("id >= 2000").filter(is_correct).count() > 980
    assert len({str(tree.splits) for tree in forest.trees}) > 1


def test_locates_held_out_secrets_without_false_positives(spark, without_python):
    examples = [make_candidate_example(n) for n in range(900)]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(examples))
    train_df = docs_df.filter("doc_id < 720")
    test_df = docs_df.filter("doc_id >= 720")
    labelled_df = find_candidates(train_df, col("file")).join(
        train_df["doc_id", "is_secret"], "doc_id"
    )
    model = train_secret_model(labelled_df, build_dictionary(docs_df))
    secrets_df = scan_for_secrets(test_df, col("file"), model)
    assert collect_sorted(secrets_df, "doc_id", "start", "length") == sort_rows(
        (row["doc_id"], row["text"].index(row["value"]), len(row["value"]))
        for row in examples[720:]
        if row["is_secret"]
    )


def test_unquoted_values_and_url_passwords_are_candidates(spark):
    # The password and URLs are synthetic.
    password = "Xk3!pw9Qa"
    contexts = [
        ("password: ", ""),
        ("password = ", ";"),
        ("password =", "\nuser = me"),
        ('"password":\t', ", and so on"),
        ("postgres://user:", "@host"),
        ("DB=redis://:", "@host:6379/0"),
        ('url: "jdbc:mysql://user:', '@host/db"'),
        ("note: password=", ""),
        ("note: password: ", ""),
        ('note: password = "', '"'),
    ]
    texts = [password.join(context) for context in contexts] + [
        "see http://host:808080/a@b"
    ]
    candidates_df = find_candidates(make_docs(spark, enumerate(texts)), lit(""))
    assert collect_sorted(
        candidates_df, "doc_id", "start", "before", "candidate"
    ) == sort_rows(
        (n, len(prefix), prefix, password) for n, (prefix, _) in enumerate(contexts)
    )


def test_handles_edge_case_rows_and_untrained_model(spark):
    text = "😀 PASSWORD=hunter22 and A1b2C3d4E5f6G7h8, again A1b2C3d4E5f6G7h8"
    docs_df = make_docs(spark, [*EDGE_CASE_ROWS, (None, text), (None, text)])
    no_path = col("line")
    candidates_df = find_candidates(docs_df, no_path)
    assert collect_sorted(candidates_df, "doc_id", "start", "candidate") == [
        (8, 0, "x" * 5000),
        (None, 11, "hunter22"),
        (None, 24, "A1b2C3d4E5f6G7h8"),
        (None, 48, "A1b2C3d4E5f6G7h8"),
    ]
    unlabelled_df = candidates_df.withColumn("is_secret", lit(None).cast("boolean"))
    model = train_secret_model(unlabelled_df, build_dictionary(make_docs(spark, [])))
    assert (
        collect_sorted(scan_for_secrets(docs_df, no_path, model), "probability")
        == [(0.5,)] * 4
    )
    assert scan_for_secrets(make_docs(spark, []), no_path, model).isEmpty()
