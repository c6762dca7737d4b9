"""Silver to gold for articles: map themes to labels and compute each label's share."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    size,
    sort_array,
    try_divide,
    when,
)

from newsgauge.functions.parsing import has_text
from newsgauge.operators.lookup import lookup_elements
from newsgauge.operators.ranking import top_n_rows
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.plans.articles.rows import low_polarity_articles
from newsgauge.settings import ARTICLES_AFTER, THEME_LABELS
from newsgauge.sources.lake import (
    input_path,
    read_input,
    read_with_row_ids,
    replace_monthly_table,
)
from newsgauge.sources.storage import new_work_folder

TOP_COUNTRIES = 50
FREQUENT_FROM_ARTICLES = 1000
SHARE_COLUMNS = {label: f"{label.lower()}_pct" for label in THEME_LABELS}
_ARTICLE = ("article_date", "country", "tone_avg")


def get_top_countries(articles: DataFrame, limit: int = TOP_COUNTRIES) -> DataFrame:
    """Return the top countries by article count. Articles with a null country are ranked as a group too."""
    counts = articles.groupBy("country").agg(F.count("*").alias("articles"))
    ranked = top_n_rows(
        counts, [desc("articles"), asc_nulls_last("country")], limit, "country_rank"
    )
    return ranked.select("country_rank", "country", "articles")


def select_articles_to_label(
    articles: DataFrame, after: date = ARTICLES_AFTER, countries: int = TOP_COUNTRIES
) -> DataFrame:
    """Select the top countries' low-polarity articles that have themes."""
    top_countries_df = broadcast(
        get_top_countries(low_polarity_articles(articles, after), countries)
    )
    return low_polarity_articles(articles.filter(has_text("themes")), after).join(
        top_countries_df, "country", "left_semi"
    )


def with_label_lists(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each article's ``matched_themes`` and their ``label_names``, preserving order and duplicates."""
    label_lookup = labels.select("theme", "cluster_name")
    return lookup_elements(
        articles, "theme_list", label_lookup, "matched_themes", "label_names"
    )


def _share_columns(total: Column, counts: Mapping[str, Column]) -> list[Column]:
    shares = {
        label: try_divide(count * 100.0, total) for label, count in counts.items()
    }
    # Adding 0.0 normalises the -0.0 produced by a negative-tone article with no economic themes.
    economic_tone = shares["ECONOMIC"] * col("tone_avg") / 100 + 0.0
    return [
        total.cast("int").alias("label_count"),
        *(share.alias(SHARE_COLUMNS[label]) for label, share in shares.items()),
        economic_tone.alias("economic_tone"),
    ]


def label_shares_from_lists(labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute each labelled article's ``SHARE_COLUMNS`` and ``economic_tone`` (tone times economic share)."""
    total = size("label_names")
    counts = {
        label: total - size(array_remove("label_names", label))
        for label in THEME_LABELS
    }
    return labelled.select(*keep, *_ARTICLE, *_share_columns(total, counts))


def label_shares(
    articles: DataFrame, labels: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Label parsed articles and apply ``label_shares_from_lists``."""
    return label_shares_from_lists(with_label_lists(articles, labels), keep)


def build_labelled_articles(
    spark: SparkSession,
    articles_path: str,
    labels_path: str,
    labelled_path: str,
    after: date = ARTICLES_AFTER,
    countries: int = TOP_COUNTRIES,
) -> DataFrame:
    """Overwrite the labelled table with the top countries' low-polarity articles and their theme labels."""
    articles = select_articles_to_label(
        read_with_row_ids(spark, articles_path, "article_id"), after, countries
    )
    labelled = with_label_lists(articles, spark.read.parquet(labels_path))
    columns = ["article_id", *_ARTICLE, "matched_themes", "label_names"]
    return replace_monthly_table(
        labelled.select(columns), labelled_path, "article_date"
    )


def build_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``label_shares`` for the articles in ``data_dir``, using its stored theme-to-label mapping."""
    articles = read_with_row_ids(
        spark, input_path(data_dir, "news_articles"), "article_id"
    )
    return label_shares(
        select_articles_to_label(articles),
        read_input(spark, data_dir, "theme_labels"),
        keep=["article_id"],
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 countries by number of recent low-polarity articles."""
    return get_top_countries(
        low_polarity_articles(read_input(spark, data_dir, "news_articles"))
    )


def articles_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled articles table from the stored theme-to-label mapping and read it back."""
    articles_path = input_path(data_dir, "news_articles")
    labels_path = input_path(data_dir, "theme_labels")
    return build_labelled_articles(
        spark, articles_path, labels_path, new_work_folder(spark, "labelled-articles")
    )


def article_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled article's social, political and economic shares, and its economic tone."""
    return build_label_shares(spark, data_dir).drop("article_id")


def frequent_country_articles(
    spark: SparkSession, data_dir: str, min_articles: int = FREQUENT_FROM_ARTICLES
) -> DataFrame:
    """Return ``article_label_shares``, excluding countries with too few articles to model."""
    shares = checkpoint_frame(article_label_shares(spark, data_dir))
    # Safe to broadcast: at most ``TOP_COUNTRIES`` rows.
    frequent_countries = broadcast(
        shares.groupBy("country").count().filter(col("count") >= min_articles)
    )
    return shares.join(frequent_countries, "country", "left_semi").select(
        shares.columns
    )


def frequent_country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries by 'frequent' or 'thin' coverage and average the label shares of each group's articles."""
    share_cols = SHARE_COLUMNS.values()
    by_country = build_label_shares(spark, data_dir).groupBy("country")
    country_totals = by_country.agg(
        F.count("*").alias("articles"),
        count_if(col("label_count") > 0).alias("with_labels"),
        *(F.sum(name).alias(name) for name in share_cols),
    )
    coverage = when(col("articles") >= FREQUENT_FROM_ARTICLES, "frequent").otherwise(
        "thin"
    )
    return country_totals.groupBy(coverage.alias("coverage")).agg(
        sort_array(collect_list("country")).alias("country_list"),
        F.sum("articles").alias("articles"),
        *(
            try_divide(F.sum(name), F.sum("with_labels")).alias(name)
            for name in share_cols
        ),
    )
