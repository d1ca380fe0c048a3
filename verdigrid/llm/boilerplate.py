"""Removal of boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.sql import aliased_exprs, with_exprs_once
from verdigrid.llm.frames import skew_join, unpack_columns, pack_columns
from verdigrid.llm.staging import stored

MAX_RATIO = 0.05

# Inline HTML elements. Any other tag is treated as a line break.
_INLINE_TAGS = (
    "a|abbr|b|cite|code|em|font|i|img|mark|q|s|small|span|strong|sub|sup|time|u"
)


def remove_boilerplate(
    pages_df: DataFrame,
    max_ratio: float = MAX_RATIO,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that occur in more than ``max_ratio`` of a site's distinct pages, and in at least two of them.

    Returns all rows with the cleaned text, adding or replacing ``n_lines`` and ``n_dropped``. Text is split on
    line feeds, and lines are compared by 64-bit hash after trimming whitespace. Blank lines are always kept.
    Pages are deduplicated by text within each site before counting, so duplicates don't inflate line frequencies.
    Rows with a null site are grouped as one site. Null text stays null and has zero lines; a page containing only
    boilerplate becomes an empty string. There is no limit on lines per text, and empty input returns no rows.
    """
    text = F.col(text_column).cast("string")
    packed_df = pack_columns(
        pages_df,
        site=F.xxhash64(site_column),
        id=F.xxhash64(id_column),
        content=F.xxhash64(site_column, text),
    )
    lines = F.split(F.col("row").getField(text_column).cast("string"), "\n")
    hashed_df = packed_df.select(
        "site", "id", "content", F.transform(lines, _hash_line).alias("lines")
    )

    # Add a null sentinel line to each page so the same aggregation also yields the page count per site.
    distinct_lines = F.array_distinct(
        F.array_append(F.coalesce("lines", F.array()), F.lit(None))
    )
    distinct_pages_df = hashed_df.select(
        "site", "content", distinct_lines.alias("lines")
    ).distinct()
    line_counts_df = (
        distinct_pages_df.select("site", F.explode_outer("lines").alias("line"))
        .groupBy("site", "line")
        .count()
    )
    line_counts_df = stored(line_counts_df.where("count > 1"))
    site_totals_df = line_counts_df.where("line IS NULL").selectExpr(
        "site", "count AS total"
    )
    line_stats_df = skew_join(
        line_counts_df.where("line IS NOT NULL"),
        site_totals_df,
        ["site"],
        "total",
        F.col("line"),
    )
    boilerplate_df = stored(
        line_stats_df.where(F.col("count") / F.col("total") > max_ratio).select(
            "site", "line", "count"
        )
    )

    exploded_df = with_exprs_once(hashed_df, lines="lines").selectExpr(
        "site", "id", "content", "posexplode(lines) AS (place, line)"
    )
    matches_df = skew_join(
        exploded_df.where("line IS NOT NULL"),
        boilerplate_df,
        ["site", "line"],
        "count",
        F.struct("id", "content"),
    )
    dropped_positions_df = matches_df.groupBy("id", "content").agg(
        *aliased_exprs(dropped="collect_set(place)")
    )

    joined_df = packed_df.join(dropped_positions_df, ["id", "content"], "left")
    joined_df = joined_df.select(
        "row", lines.alias("lines"), F.coalesce("dropped", F.array()).alias("dropped")
    )
    retained_lines_expr = "transform(array_except(sequence(0, array_size(lines) - 1), dropped), place -> lines[place])"
    return unpack_columns(
        joined_df,
        **{text_column: F.array_join(F.expr(retained_lines_expr), "\n")},
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_dropped=F.array_size("dropped"),
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/:?#]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract text from HTML, one line per block, stripping scripts, styles, comments and tags. Entities aren't decoded.

    As in a browser, an unclosed script, style or comment extends to the end of the page, which avoids rescanning it.
    """
    hidden_pattern = r"(script|style)(?=[\s/>]).*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z)"
    strip_pattern = rf"<(?is:{hidden_pattern}|/?(?:{_INLINE_TAGS})\b[^<>]*+>)"
    text = F.regexp_replace(
        F.regexp_replace(html, strip_pattern, ""), r"<[^<>]*+>(?:\s*+<[^<>]*+>)*+", "\n"
    )
    return F.btrim(text, F.lit("\n"))


def _hash_line(line: Column) -> Column:
    normalized = F.trim(
        F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    )
    return F.nullif(F.xxhash64(normalized), F.xxhash64(F.lit("")))
