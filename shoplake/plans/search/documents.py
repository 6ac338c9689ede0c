"""Per-log search transformations: lemmatization, token filtering and field extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json_text import (
    json_type,
    members,
    parse_json_object,
    quote_numbers,
)
from shoplake.functions.text import tokenize
from shoplake.operators.lemmas import Lemmatizer
from shoplake.plans.search.index import tokenize_messages


def lemmatize_messages(messages: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Return each message's lemmatized text, token count and number of changed tokens."""
    changed_flags = F.zip_with("tokens", "lemmas", lambda token, lemma: token != lemma)
    return lemmatizer.texts(tokenize_messages(messages), "log_id").select(
        "log_id",
        F.array_join("lemmas", " ").alias("processed_message"),
        F.size("tokens").cast("bigint").alias("token_count"),
        F.size(F.array_remove(changed_flags, False))
        .cast("bigint")
        .alias("changed_count"),
    )


def filter_by_all_tokens(messages: DataFrame, query_text: str) -> DataFrame:
    """Return messages that match every query token exactly, or none if the query has no tokens."""
    query_tokens = tokenize(F.lit(query_text))
    message = F.col("message")
    # Prefilter by substring: it is far cheaper than tokenizing and eliminates most messages.
    has_all_substrings = F.forall(
        query_tokens, lambda token: F.lower(message).contains(token)
    )
    has_all_tokens = F.size(F.array_except(query_tokens, tokenize(message))) == 0
    return messages.filter(
        (F.size(query_tokens) > 0) & has_all_substrings & has_all_tokens
    )


def explode_message_fields(messages: DataFrame) -> DataFrame:
    """Explode JSON object messages into one row per field, or per element for array fields.

    ``element_number`` starts at 1 for array elements and is 0 for any other value. Numbers keep
    their original formatting, and nested values are rendered as JSON text.
    """
    message = F.col("message")
    fields = F.zip_with(
        members(parse_json_object(message, "map<string, variant>")),
        members(parse_json_object(quote_numbers(message), "map<string, string>")),
        lambda variant_entry, text_entry: F.struct(
            variant_entry["key"].alias("field_name"),
            _to_indexed_elements(variant_entry["value"], text_entry["value"]).alias(
                "elements"
            ),
        ),
    )
    return messages.select("log_id", F.inline(fields)).select(
        "log_id", "field_name", F.inline("elements")
    )


def _to_indexed_elements(variant: Column, text: Column) -> Column:
    def build_element(number: Column, value: Column) -> Column:
        return F.struct(number.alias("element_number"), value.alias("field_value"))

    def format_value(variant: Column, text: Column) -> Column:
        is_nested = json_type(variant).isin("array", "object")
        return F.when(is_nested, variant.cast("string")).otherwise(text)

    is_array = json_type(variant) == "array"
    items = F.zip_with(
        variant.cast("array<variant>"), F.from_json(text, "array<string>"), format_value
    )
    indexed_elements = F.transform(items, lambda value, i: build_element(i + 1, value))
    single_element = F.array(
        build_element(F.lit(0), F.when(~is_array, format_value(variant, text)))
    )
    return F.when(is_array & (text != "[]"), indexed_elements).otherwise(single_element)
