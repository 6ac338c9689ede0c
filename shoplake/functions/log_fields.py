"""Column expressions for clickstream log fields."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.numbers import parse_decimal

# The dashboard's product keyword and browser options, and the event types that the site emits.
KEYWORDS = ("Lipstick", "Foundation", "Mascara", "Eyeliner", "Nail Polish", "BB")
BROWSERS = ("Chrome", "Firefox", "Safari", "Opera")
EVENTS = (
    "login",
    "logout",
    "search",
    "view_product",
    "add_to_cart",
    "checkout",
    "purchase",
)


def is_event(name: str) -> Column:
    return F.col("event") == name


def ingest_date() -> Column:
    """Return the date on which the record was ingested."""
    return F.col("ingest_ts").cast("date").alias("ingest_date")


def latitude() -> Column:
    return parse_decimal(F.get("location", 0))


def longitude() -> Column:
    return parse_decimal(F.get("location", 1))


def region() -> Column:
    """Return the elements of ``location`` after the coordinates, joined by commas.

    The result is null if the coordinates are missing.
    """
    length = F.size("location")
    return F.when(length >= 2, F.array_join(F.slice("location", 3, length), ", ", ""))


def normalized_keyword() -> Column:
    """Return the search text, trimmed and lowercased."""
    return F.lower(F.trim("search_keywords"))


def searched_for(keyword: str) -> Column:
    """Check whether the search text contains ``keyword``, ignoring case."""
    return F.lower(F.coalesce("search_keywords", F.lit(""))).contains(keyword.lower())


def uses_browser(browser: str) -> Column:
    """Check whether the user agent contains ``browser``, either as given or in lowercase.

    A user agent can match several browsers: Chrome's also contains Safari, so it matches both.
    """
    user_agent = F.coalesce("user_agent", F.lit(""))
    return user_agent.contains(browser) | user_agent.contains(browser.lower())


def matching(choices: Iterable[str], predicate: Callable[[str], Column]) -> Column:
    """Return an array of the ``choices`` for which the row satisfies ``predicate``."""
    matches = [F.when(predicate(choice), choice) for choice in dict.fromkeys(choices)]
    return F.array_compact(F.array(*matches).cast("array<string>"))
