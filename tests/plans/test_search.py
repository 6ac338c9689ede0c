import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoplake.operators.lemmas import Lemmatizer
from shoplake.plans.clickstream.store import LogStore
from shoplake.plans.expected_sql import tokens
from shoplake.plans.search import (
    demand,
    documents,
    expected_sql,
    index,
    matching,
    queries,
    ranking,
)
from shoplake.plans.search.answers import search_logs, open_searchable_logs
from shoplake.plans.search.language_model import lemmatize_in_context
from shoplake.plans.search.lemma_model import LemmaModel, count_lemmatized_hits
from shoplake.sources import scratch
from shoplake.sources.files import Folder
from tests.support import (
    assert_same_rows,
    max_file_row_count,
    max_partition_row_count,
    get_executed_plan,
    collect_rows,
    make_similar_logs,
    table,
)

EXPECTED = {
    queries.log_search: expected_sql.TOP_HITS,
    queries.search_multi_field: expected_sql.MULTI_FIELD_TOP_HITS,
    queries.search_fuzzy_multi_field: expected_sql.FUZZY_MULTI_FIELD_TOP_HITS,
    queries.search_index_build: expected_sql.INDEX_ENTRIES,
    queries.search_stored_index: expected_sql.TOP_HITS,
    queries.search_lemmatize_logs: expected_sql.LEMMATISED_MESSAGES,
    queries.search_fuzzy_terms: expected_sql.MATCHING_TERMS,
    queries.search_all_words: expected_sql.LOGS_MATCHING_ALL_TOKENS,
    queries.search_hit_totals: expected_sql.HIT_TOTALS,
    queries.search_hit_fields: expected_sql.SAFARI_LOGOUT_FIELDS,
    queries.search_facets: expected_sql.HIT_FACETS,
    queries.keyword_product_match: expected_sql.PRODUCTS_PER_KEYWORD,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_result_matches_sql(shop, query, result):
    shop.assert_matches(result, EXPECTED[query])


def messages(spark, *texts):
    return table(spark, enumerate(texts, 1), log_id="bigint", message="string")


def indexed(logs, folder, ingest_date="2024-05-01"):
    dated_logs = index.with_partition_columns(
        logs.withColumn("ingest_ts", F.lit(ingest_date).cast("timestamp_ntz"))
    )
    index.StoredIndex(folder).add(dated_logs, batch_id=ingest_date)
    return index.StoredIndex(folder).open()


@pytest.fixture(params=["scanned", "stored", "stored, many terms"])
def small_index(request, spark, folder, monkeypatch):
    texts = ["chrome lipstick stockholm", "safari logout paris"]
    logs = messages(
        spark, *texts, "chrome lipstick lipstick paris login nail", None, "?!"
    )
    if request.param == "scanned":
        return index.ScannedIndex(logs)
    if request.param != "stored":
        monkeypatch.setattr(index, "_PUSHED_DOWN_KEYS", 1)
    return indexed(logs, folder)


def test_scores_match_hand_computed_values(spark, small_index):
    texts = ["lipsticks", "Chrome, Stockholm", "lipstik", "nial", "zz"]
    requests = matching.create_requests(spark, texts)
    forms = table(spark, [("lipsticks", "lipstick")], form="string", lemma="string")
    hits = ranking.search(
        small_index, matching.query_tokens(requests, Lemmatizer(forms))
    )
    assert_same_rows(
        hits.withColumn("score", F.round("score", 6)),
        [
            (1, 1, 3, 0.566580),
            (1, 2, 1, 0.523548),
            (2, 1, 1, 1.616118),
            (2, 2, 3, 0.390192),
            (3, 1, 3, 0.485640),
            (3, 2, 1, 0.448756),
            (4, 1, 3, 0.610705),
        ],
    )


def test_search_without_matches_returns_empty_result(odd_shop):
    assert odd_shop.run(queries.log_search, texts="qqqqqqqq").isEmpty()


def test_hit_ids_are_pushed_down_to_log_scan(odd_shop):
    assert "PushedFilters: [In(log_id" in get_executed_plan(
        odd_shop.run(queries.log_search, texts="paris")
    )


def test_query_terms_are_pushed_down_to_stored_index_scan(spark, folder):
    stored_index = indexed(messages(spark, "a b", "b c d e"), folder)
    assert stored_index.corpus() == (2, 3.0)
    postings = stored_index.postings(table(spark, [("a",), ("c",)], term="string"))
    assert "PushedFilters: [In(term, [a,c])]" in get_executed_plan(postings)


def test_rare_term_falls_in_one_file_range_and_hot_term_spans_several(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    logs = session.range(0, 4_000, 1, 4).selectExpr(
        "id AS log_id", "'hot w' || id AS message"
    )
    postings = indexed(logs, folder).stored_postings
    file_ranges = (
        postings.groupBy(F.input_file_name())
        .agg(F.min("term"), F.max("term"))
        .collect()
    )
    assert len(file_ranges) == 8
    assert (
        sum(min_term <= "w1234" <= max_term for _, min_term, max_term in file_ranges)
        == 1
    )
    assert (
        sum(min_term <= "hot" <= max_term for _, min_term, max_term in file_ranges) >= 4
    )


@pytest.mark.parametrize("count", [1_000, 4_000])
def test_postings_per_task_stay_bounded_as_log_count_grows(
    spark, folder, task_rows, count
):
    stored_index = indexed(make_similar_logs(spark, count), folder)
    assert max_file_row_count(stored_index.stored_postings) <= 2 * task_rows
    entry_counts = stored_index.entries().groupBy("tf", "dl", "df").count()
    assert_same_rows(entry_counts, [(1, 4, count, 3 * count), (1, 4, 1, count)])


def test_large_vocabulary_join_does_not_sort_postings(spark, folder, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    entries = indexed(
        messages(session, "a b", "b b"), Folder(session, folder.path)
    ).entries()
    assert "Sort" not in get_executed_plan(entries)
    assert_same_rows(entries, [("a", 1, 1, 2, 1), ("b", 1, 1, 2, 2), ("b", 2, 2, 2, 2)])


@pytest.mark.parametrize("stored", [False, True])
def test_scoring_partitions_scale_with_matches_across_requests(
    spark, folder, task_rows, stored
):
    logs = make_similar_logs(spark, 400)
    search_index = indexed(logs, folder) if stored else index.ScannedIndex(logs)
    noop_lemmatizer = Lemmatizer(table(spark, [], form="string", lemma="string"))
    query_tokens = matching.query_tokens(
        matching.create_requests(spark, ["paris"] * 30), noop_lemmatizer
    )
    score = math.log(1 + 0.5 / 400.5)
    expected = [
        (query_id, log_id, score) for query_id in range(1, 31) for log_id in range(400)
    ]
    for scores in (
        ranking.score_messages(search_index, query_tokens),
        ranking.score_multi_field(
            search_index, query_tokens, noop_lemmatizer, fuzzy=False
        ),
    ):
        assert max_partition_row_count(scores) <= 2 * task_rows
        assert_same_rows(scores.select("query_id", "log_id", "score"), expected)


def test_search_logs_lemmatizes_scores_both_fields_and_counts_hits(spark):
    logs = messages(spark, "bought", "buy", "bug", "other")
    forms = table(
        spark, [("bought", "buy"), ("buying", "buy")], form="string", lemma="string"
    )
    requests = matching.create_requests(spark, ["Buying", "nothing"])
    hits = search_logs(
        index.ScannedIndex(logs), logs, requests, Lemmatizer(forms), hits=3
    )
    # "buy" occurs in one of the four logs before lemmatization and in two after.
    raw_idf = math.log(1 + 3.5 / 1.5)
    lemma_idf = math.log(1 + 2.5 / 2.5)
    ranked = [
        (2, raw_idf, 3, "buy"),
        (3, raw_idf * 2 / 3, 3, "bug"),
        (1, lemma_idf, 3, "bought"),
    ]
    assert_same_rows(hits, [(1, rank, *hit) for rank, hit in enumerate(ranked, 1)])


def test_ranks_have_no_gaps_when_index_is_stale(spark, folder):
    store = LogStore(folder / "logs")
    stored_index = index.StoredIndex(folder / "index")
    logs = [(n, "web", f"2024-05-0{1 + n % 2}", "paris") for n in range(6)]
    fields = {"log_id": "bigint", "dataset": "string", "ingest_ts": "timestamp_ntz"}
    for batch_id, batch in enumerate([logs[:4], logs[4:]]):
        store.append(table(spark, batch, **fields, message="string"), batch_id)
        stored_index.catch_up(store)
    store.expire("", 0, as_of=date(2024, 5, 2))

    noop_lemmatizer = Lemmatizer(table(spark, [], form="string", lemma="string"))
    hits = search_logs(
        *open_searchable_logs(store, stored_index),
        matching.create_requests(spark, "paris"),
        noop_lemmatizer,
    )
    expected = [(1, 1, 3), (2, 3, 3), (3, 5, 3)]
    assert_same_rows(hits.select("hit_rank", "log_id", "total_hits"), expected)


def test_stored_model_lemmatizes_words_missing_from_training_examples(spark, folder):
    log_index = index.ScannedIndex(
        messages(spark, *["cactus shop new paris glass"] * 2, "pari")
    )
    examples = [("radii", "radius"), ("fungi", "fungus"), ("went", "go")]
    with pytest.raises(FileNotFoundError):
        LemmaModel(folder).lemmatizer(matching.create_requests(spark, "x"))
    LemmaModel(folder).train(
        log_index, table(spark, examples, form="string", lemma="string")
    )

    requests = matching.create_requests(
        spark, ["Cacti, went shopping", "Paris news kittens", None]
    )
    assert_same_rows(
        count_lemmatized_hits(LemmaModel(folder), log_index, requests),
        [(1, 3, "cactus go shop", 2), (2, 3, "paris news kittens", 3), (3, 0, "", 0)],
    )


def test_stored_model_lemmatizes_held_out_forms_and_preserves_other_words(sample_shop):
    result = sample_shop.run(queries.lemma_model_search)
    predicted = {row.query_id: row.processed_query.split() for row in result.collect()}
    words = sample_shop.sql(f"""SELECT query_id, place, word, lemma
        FROM search_requests, unnest({tokens("query_text")}) WITH ORDINALITY AS asked(word, place)
        LEFT JOIN lemma_forms ON word = form""")
    correct = [
        predicted[query][pos - 1] == lemma for query, pos, _, lemma in words if lemma
    ]
    changed = [
        predicted[query][pos - 1] != word
        for query, pos, word, lemma in words
        if not lemma
    ]
    assert sum(correct) >= 0.8 * len(correct) and sum(changed) <= 0.03 * len(changed)


def test_exploded_fields_preserve_literal_value_formatting(spark):
    text = r"""{"n": 1.50, "s": "[\"é\"]", "e": [ ],
                "l": [1E3, null, {"k": 2}], "o": {}, "b": true}"""
    assert_same_rows(
        documents.explode_message_fields(messages(spark, text, text[:-1])).drop(
            "log_id"
        ),
        [
            ("n", 0, "1.50"),
            ("s", 0, '["é"]'),
            ("e", 0, None),
            ("l", 1, "1E3"),
            ("l", 2, None),
            ("l", 3, '{"k":2}'),
            ("o", 0, "{}"),
            ("b", 0, "true"),
        ],
    )


def test_language_model_disambiguates_lemmas_by_context(spark):
    corpus = [
        "green leaf extract",
        "visitors leave early",
        "a star rating here",
        "users rate it",
    ]
    corpus *= 3
    cases = {
        "Green leaves extract": "green leaf extract",
        "visitors leaves early": "visitors leave early",
        "a star ratings here": "a star rating here",
        "glass unheard-of kittens": "glass unheard of kittens",
        None: "",
    }
    result = lemmatize_in_context(
        messages(spark, *cases, *corpus), ["log_id"], "message"
    )
    processed = [row.processed_text for row in result.orderBy("log_id").collect()]
    assert processed == [*cases.values(), *corpus]


def test_language_model_lemmatizes_only_with_corpus_evidence(spark):
    unchanged = [
        "from paris today",
        "the news today",
        "good evening all",
        "our wedding dress",
    ] * 5
    unchanged += ["a new lipstick", "not even close", "they wed soon"] * 5 + ["pari"]
    cases = {
        "she buys serum": "she buy serum",
        "we keep buying serum": "we keep buy serum",
    }
    result = lemmatize_in_context(
        messages(spark, *cases, *unchanged), ["log_id"], "message"
    )
    processed = [row.processed_text for row in result.orderBy("log_id").collect()]
    assert processed == [*cases.values(), *unchanged]


def test_language_model_has_high_recall_and_precision_on_held_out_dictionary(
    sample_shop,
):
    predictions = sample_shop.run(queries.model_lemmatize_logs)
    requests = sample_shop.table("search_requests")
    assert predictions.filter("source = 'query'").count() == requests.count()
    processed = dict(
        collect_rows(
            predictions.filter("source = 'log'").select("text_id", "processed_text")
        )
    )
    lemmas = {log_id: text.split() for log_id, text in processed.items()}
    inflected = sample_shop.sql(f"""WITH {expected_sql.SEARCH_BASE_CTES}
        SELECT log_id, place, term FROM lemmas WHERE term <> spelling""")
    correct_count = sum(
        lemmas[log_id][pos - 1] == lemma for log_id, pos, lemma in inflected
    )
    assert correct_count >= 0.85 * len(inflected)
    changed_count = (
        predictions.filter("source = 'log'").agg(F.sum("changed_count")).first()[0]
    )
    assert correct_count >= 0.95 * changed_count


def test_related_terms_use_only_page_views_within_attribution_window(spark):
    logs = []
    for user in range(40):
        keywords, page = (
            ("립스틱 2", "shop/lipstick") if user % 2 else (" MASCRA", "shop/mascara")
        )
        logs += [
            (str(user), "search", keywords, None, "2024-03-10 02:00:00"),
            (str(user), "view_product", "", [page, None, ""], "2024-03-10 02:30:00"),
            (str(user), "view_product", "", [f"later/{page}s"], "2024-03-10 02:30:01"),
            (None, "search", keywords, ["nobody"], "n/a"),
        ]
    fields = {"log_id": "bigint", "user_id": "string", "event": "string"}
    fields |= {
        "search_keywords": "string",
        "page_views": "array<string>",
        "timestamp": "string",
    }
    related = demand.find_related_terms(
        table(spark, [(n, *log) for n, log in enumerate(logs)], **fields)
    )
    pairs = [("립스틱", "lipstick"), ("mascra", "mascara")]
    assert_same_rows(
        related.select("term", "related_term"), pairs + [pair[::-1] for pair in pairs]
    )


def test_related_terms_map_query_variants_to_site_vocabulary(large_shop):
    related = large_shop.run(queries.search_related_terms).collect()
    top_related = {
        row.term: row.related_term for row in related if row.related_rank == 1
    }
    plurals = [
        "lipsticks",
        "mascaras",
        "foundations",
        "eyeliners",
        "concealers",
        "serums",
    ]
    assert [top_related[word] for word in plurals] == [word[:-1] for word in plurals]
    assert (top_related["nail"], top_related["bb"]) == ("polish", "cream")
    assert not {"home", "product"} & {
        row.related_term for row in related if row.term == "lipstick"
    }
    assert all(0 < row.score <= 1 and row.term != row.related_term for row in related)
