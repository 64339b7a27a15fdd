"""Tests for the store and for reading inputs with their declared schemas."""

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from earshot import schemas
from earshot.operators.keywords import keyword_frequency
from earshot.operators.scoring import score
from earshot.operators.themes import review_themes
from earshot.schemas import SchemaError
from earshot.sources import store as store_module
from earshot.sources.files import HadoopFolder
from earshot.sources.inputs import Inputs
from earshot.sources.store import Store
from tests.support import collect_as_map, write_table


def create_key_value_df(spark, **values):
    return spark.createDataFrame(
        [(None if k == "none" else k, v) for k, v in values.items()], "k string, v int"
    )


def read_sorted_rows(store, table="t"):
    return sorted(
        map(tuple, Store(store.spark, store.root).read(table).collect()), key=repr
    )


def test_transaction_is_atomic(spark, store):
    store.write("t", create_key_value_df(spark, a=1))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.write("t", create_key_value_df(spark, b=2))
        store.write("u", create_key_value_df(spark, c=3))
        store.record("done", True)
        assert store.read("t").first().k == "b" and read_sorted_rows(store) == [
            ("a", 1)
        ]
        raise ZeroDivisionError
    assert (read_sorted_rows(store), store.tables(), store.note("done")) == (
        [("a", 1)],
        ["t"],
        None,
    )


def test_merge_upserts_and_deletes_rows(spark, store):
    store.merge("t", create_key_value_df(spark, a=1, b=1, none=1), ["k"])
    snapshot_df = store.read("t")
    store.merge(
        "t",
        create_key_value_df(spark, c=2, none=2),
        ["k"],
        gone=create_key_value_df(spark, a=0),
    )
    store.merge(
        "t",
        create_key_value_df(spark, c=3),
        ["k"],
        gone=create_key_value_df(spark, z=0),
    )
    assert read_sorted_rows(store) == [("b", 1), ("c", 3), (None, 2)]
    store.merge(
        "t",
        create_key_value_df(spark, a=4),
        ["k"],
        gone=create_key_value_df(spark, none=0),
    )
    assert read_sorted_rows(store) == [("a", 4), ("b", 1), ("c", 3)]
    assert snapshot_df.count() == 3


def test_table_can_be_emptied_and_repopulated(spark, store):
    store.write("t", create_key_value_df(spark, a=1))
    initial_revision = store.revision("t")
    store.merge(
        "t", create_key_value_df(spark), ["k"], gone=create_key_value_df(spark, a=0)
    )
    assert read_sorted_rows(store) == [] and store.revision("t") != initial_revision
    store.merge("t", create_key_value_df(spark, b=2), ["k"])
    assert read_sorted_rows(store) == [("b", 2)]


def test_bucket_count_grows_with_table_and_small_merge_rewrites_one_bucket(
    spark, store, monkeypatch, capsys
):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 25_000)
    store.write("t", spark.range(50_000).selectExpr("'k' || id AS k", "0 AS v"), ["k"])
    store.merge("t", create_key_value_df(spark, k0=1), ["k"])
    parts_before = set(store.parts("t"))
    store.merge("t", create_key_value_df(spark, k1=3), ["k"])
    assert (
        len(parts_before) > 2 * store_module.MIN_BUCKETS
        and len(parts_before - set(store.parts("t"))) == 1
    )
    assert tuple(store.read("t").selectExpr("count(*)", "sum(v)").first()) == (
        50_000,
        4,
    )
    assert collect_as_map(
        store.lookup("t", create_key_value_df(spark, k1=0, absent=0), ["k"]), "k", "v"
    ) == {"k1": 3}
    assert (
        sum(
            spark.read.parquet(f"{store.root}/{part}").count()
            for part in set(store.parts("t")) - parts_before
        )
        < 5_000
    )
    store.read("t").explain()
    assert not {"Exchange", "Union", "Window"} & set(
        re.findall("[A-Z][a-z]+", capsys.readouterr().out)
    )


def test_merge_reads_only_affected_buckets_without_shuffling_them(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    original_write = store_module.write_buckets
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = Store(session, str(tmp_path / "a store"))
    store.write(
        "t",
        session.range(1_000).selectExpr("nullif('k' || id, 'k0') AS k", "0 AS v"),
        ["k"],
    )
    parts_before = set(store.parts("t"))
    store.merge("t", create_key_value_df(session, none=1), ["k"])
    # Corrupt the original files so the next merge fails if it reads an earlier version or another bucket.
    original_contents = {
        file: file.read_bytes() for file in map(Path(store.root).joinpath, parts_before)
    }
    for file in original_contents:
        file.write_bytes(b"spoilt")

    monkeypatch.setattr(
        store_module,
        "write_buckets",
        lambda df, *args: df.explain() or original_write(df, *args),
    )
    store.merge("t", create_key_value_df(session, none=2), ["k"])
    plan_above_scan, bucketed_marker, _ = capsys.readouterr().out.partition(
        "Bucketed: true"
    )
    assert (
        bucketed_marker
        and "SortMergeJoin" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert tuple(store.read("t").selectExpr("count(*)", "sum(v)").first()) == (1_000, 2)
    assert session.catalog.listTables() == []


def test_day_partitioned_merge_rewrites_only_folders_with_matching_keys(spark, store):
    for batch_df in (
        create_key_value_df(spark, a=1, none=1),
        create_key_value_df(spark, b=1, c=-2),
    ):
        store.merge("t", batch_df, ["k"], day="v")
    parts_before = set(store.parts("t"))
    store.merge(
        "t",
        create_key_value_df(spark, d=1),
        ["k"],
        gone=create_key_value_df(spark, none=1),
    )
    assert len(parts_before) == 3 and len(parts_before - set(store.parts("t"))) == 1
    assert read_sorted_rows(store) == [("a", 1), ("b", 1), ("c", -2), ("d", 1)]


def test_append_compacts_only_day_partitions_over_folder_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store.append("t", create_key_value_df(spark, old=1), day="v")
    (first_day_part,) = store.parts("t")
    for _ in range(3):
        store.append("t", create_key_value_df(spark, new=2), day="v")
    assert first_day_part in store.parts("t") and len(store.parts("t")) == 2
    assert read_sorted_rows(store) == [("new", 2)] * 3 + [("old", 1)]


@pytest.mark.parametrize("day", ["v", None])
def test_append_compacts_small_folders_and_skips_full_ones(
    spark, store, monkeypatch, day
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 25_000)
    store.append("t", spark.range(50_000).selectExpr("'k' || id AS k", "1 AS v"), day)
    (full_part,) = store.parts("t")
    for _ in range(3):
        store.append("t", spark.range(1).selectExpr("'new' AS k", "1 AS v"), day)
    assert full_part in store.parts("t") and len(store.parts("t")) == 2
    assert tuple(
        store.read("t").selectExpr("count(*)", "count_if(k = 'new')").first()
    ) == (50_003, 3)


def test_latest_manifest_is_found_without_listing_older_folders(
    store, tmp_path, monkeypatch
):
    for folder in ("0000000", "0000001", "0000002", "0000003"):
        (tmp_path / "store/_manifests" / folder).mkdir(parents=True)
    (tmp_path / "store/_manifests/0000001/999.json").write_text(
        '{"number": 1999, "tables": {}, "notes": {"a": 1}}'
    )
    glob_patterns = []
    original_matching = HadoopFolder.matching
    monkeypatch.setattr(
        HadoopFolder,
        "matching",
        lambda self, pattern: glob_patterns.append(pattern)
        or original_matching(self, pattern),
    )
    store.record("b", 2)
    assert (store.note("a"), store.note("b")) == (1, 2)
    assert set(glob_patterns) == {
        "_manifests/*",
        *(f"_manifests/000000{number}/*.json" for number in (1, 2, 3)),
    }


def test_concurrent_write_conflict_raises_instead_of_losing_updates(spark, store):
    with pytest.raises(FileExistsError), store.transaction():
        Store(spark, store.root).record("winner", "second")
        store.record("winner", "first")
    assert store.note("winner") == "second"


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table t"):
        store.read("t")


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    write_table(
        tmp_path / "campaigns.parquet", [], schemas.columns(campaign_id=schemas.LONG)
    )
    with pytest.raises(
        SchemaError,
        match="campaign_id should be string but is bigint.*spend .* missing",
    ):
        Inputs(spark, str(tmp_path)).table("campaigns", schemas.CAMPAIGNS)


def test_empty_folder_reads_as_empty_table_and_missing_folder_raises(spark, tmp_path):
    (tmp_path / "review_feed.parquet").mkdir()
    inputs = Inputs(spark, str(tmp_path))
    assert (
        inputs.review_feed.isEmpty()
        and inputs.stream("review_feed", schemas.REVIEW_FEED).isStreaming
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        inputs.stream("events", schemas.EVENTS)


def test_csv_word_lists_are_loaded_and_validated(spark, tmp_path):
    (tmp_path / "lexicon.csv").write_text(
        'token,kind,weight\ngood,word,1.9\n""":)""",word,2\n'
    )
    (tmp_path / "pain_actions.csv").write_text(
        "pain_point,recommended_action\nleaks,\n"
    )
    assert Inputs(spark, str(tmp_path)).lexicon == {
        "good": ("word", 1.9),
        '":)"': ("word", 2.0),
    }
    with pytest.raises(SchemaError, match="every row needs a value"):
        assert Inputs(spark, str(tmp_path)).pain_actions


def test_duplicates_in_unkeyed_word_list_are_removed_and_reported(spark, tmp_path):
    (tmp_path / "aspect_keywords.csv").write_text(
        "aspect,keyword\nsizing,fit\nsizing,fit\n"
    )
    inputs = Inputs(spark, str(tmp_path))
    assert (
        inputs.aspect_keywords == {"sizing": ["fit"]} and "2 times" in inputs.repeats[0]
    )


def test_word_lists_scale_to_150_000_rows(spark, tmp_path):
    words = [
        f"x{number}x".translate(str.maketrans("0123456789", "abcdefghij"))
        for number in range(150_000)
    ]
    for name, other_values in {
        "lexicon": ("word", 2.0),
        "theme_keywords": ("Any",),
        "stop_words": ("base",),
    }.items():
        schema, _ = schemas.WORD_LISTS[name]
        write_table(
            tmp_path / f"{name}.parquet",
            [dict(zip(schema.names, (word, *other_values))) for word in words],
            schema,
        )
    inputs = Inputs(spark, str(tmp_path))
    reviews_df = spark.range(3).selectExpr(
        f"'{words[-1]} boots' AS review_text", "'P' AS product_name"
    )
    scored_df = score(reviews_df, inputs.lexicon)
    assert collect_as_map(
        review_themes(scored_df, inputs.theme_keywords), "theme", "avg_sentiment"
    ) == {words[-1]: 0.4588}
    assert collect_as_map(
        keyword_frequency(scored_df, inputs.stop_words), "keyword", "frequency"
    ) == {"boots": 3}


def test_starter_pack_is_used_only_when_requested(spark, tmp_path):
    (tmp_path / "theme_keywords.csv").write_text("keyword,theme_category\nmine,Own\n")
    with pytest.raises(SchemaError, match="lexicon: the word list is missing"):
        assert Inputs(spark, str(tmp_path)).lexicon
    inputs = Inputs(spark, str(tmp_path), fill_gaps=True)
    assert inputs.theme_keywords == {"mine": "Own"}
    assert [inputs.lexicon[token][0] for token in ("great", "very", "not")] == [
        "word",
        "booster",
        "negation",
    ]
    assert inputs.pain_patterns.keys() == inputs.pain_actions.keys()
    assert (
        "price"
        in Inputs(spark, str(tmp_path), starter_lists=["theme_keywords"]).theme_keywords
    )


def test_published_lexicon_is_extended_with_default_modifiers(spark, tmp_path):
    (tmp_path / "lexicon.txt").write_text(
        'good\t1.9\t0.9\t[2, 1, 3]\n:D\t2.3\n"-"\t-0.5\n'
    )
    lexicon = Inputs(spark, str(tmp_path)).lexicon
    assert [lexicon[token] for token in ("good", ":d", '"-"')] == [
        ("word", 1.9),
        ("word", 2.3),
        ("word", -0.5),
    ]
    assert [lexicon[token][0] for token in ("very", "not")] == ["booster", "negation"]
