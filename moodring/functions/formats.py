"""Sentiment labels and output line formatting for the streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line formats and ranking titles. Downstream tools parse these lines, so whitespace is significant.
REPORT_LINE = "####%s; %s; %s;%s"
RANKING_HEADER = "%s in last %s min. (%s total):"
RANKING_LINE = "Score: %s ( %s tweets) - Hashtag: %s"
PAIR_LINE = "(%s,%s,%s)"
FEED_LINE = "[ %s ] %s"
BATCH_NAME = "tweets-%s.json"
PRINTED_TIME = "yy-MM-dd hh:mm:ss"
RANKING_TITLES = {
    "en": "English",
    "it": "Italian sentiment",
    "br": "Brazilian sentiment",
}


def fill_template(template: str, *values: Column | str) -> Column:
    """Substitute columns for '%s' placeholders, avoiding the per-row format parsing of ``format_string``."""
    prefix, *literals = map(F.lit, template.split("%s"))
    return F.concat(
        prefix, *(part for pair in zip(values, literals, strict=True) for part in pair)
    )


def sentiment_label(score: Column) -> Column:
    """Label a score as positive, negative or neutral based on its sign."""
    return (
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )


def printed_time(time: Column | str) -> Column:
    """Format a timestamp as 12-hour time without AM/PM. Avoids ``date_format``, which uses the session time zone."""
    return F.to_csv(F.struct(time), {"timestampNTZFormat": PRINTED_TIME})


def format_report_line() -> Column:
    """Format a report row."""
    return fill_template(
        REPORT_LINE, "lang", printed_time("window_end"), "n_pairs", "score_sum"
    )


def format_ranking_header(window_minutes: float) -> Column:
    """Format a language's ranking header, falling back to the language code if it has no title."""
    titles = F.create_map(
        *(F.lit(text) for entry in RANKING_TITLES.items() for text in entry)
    )
    title = F.coalesce(titles[F.col("lang")], F.col("lang"))
    return fill_template(RANKING_HEADER, title, F.lit(f"{window_minutes:g}"), "n_pairs")


def format_ranking_line() -> Column:
    """Format a ranked score-hashtag pair."""
    return fill_template(RANKING_LINE, "score", "n_posts", "hashtag")


def format_pair_line() -> Column:
    """Format a pair count for the per-language files, whose format doubles both the count and the score."""
    return fill_template(
        PAIR_LINE, printed_time("window_end"), F.col("n_posts") * 2, F.col("score") * 2
    )


def format_feed_line() -> Column:
    """Format a scored post, left-padding the score to at least two characters."""
    score = F.col("score").cast("string")
    return fill_template(
        FEED_LINE, F.lpad(score, F.greatest(F.length(score), F.lit(2)), " "), "preview"
    )
