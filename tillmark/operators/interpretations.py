"""Generate three descriptive sentences for each predefined question from its result tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, lit

from tillmark.operators.customers import MEASURES
from tillmark.operators.relational import summary_rows, union_all


def _value_where(condition: str, value: str) -> str:
    """Return a SQL aggregate that selects `value` from the single row matching `condition`."""
    return f"max({value}) FILTER (WHERE {condition})"


def _top_score_combination(column: str) -> str:
    return f"min_by(concat(r_score, f_score, m_score), struct(-{column}, r_score, f_score, m_score))"


_MONTH_SPAN = ("min(invoice_month)", "max(nullif(invoice_month, 'NaT'))")
_CORRELATION_TEXT_EXPR = (
    "format_string('%s and %s, coefficient %.3f', variable1, variable2, spearman)"
)

# Keyed by result table and point ID. Each entry is a format string followed by its arguments, as SQL aggregates.
_SENTENCE_TEMPLATES = {
    "monthly_trends": {
        "Q01-I1": (
            "Revenue is highest in %s, at %.2f.",
            _value_where("is_peak", "invoice_month"),
            "max(revenue)",
        ),
        "Q01-I2": (
            "Revenue is lowest in %s, at %.2f.",
            _value_where("is_low", "invoice_month"),
            "min(revenue)",
        ),
        "Q01-I3": ("Dated sales run from %s to %s.", *_MONTH_SPAN),
    },
    "country_contribution": {
        "Q02-I1": (
            "The largest market is %s, with %.2f or %.2f percent of the revenue that names a country.",
            _value_where("revenue_rank = 1", "country"),
            "max(revenue)",
            "max(revenue_share_percent)",
        ),
        "Q02-I2": ("Valid purchases come from %d countries.", "count(*)"),
        "Q02-I3": (
            "The largest market has %d identified customers.",
            _value_where("revenue_rank = 1", "unique_customers"),
        ),
    },
    "purchase_behavior_summary": {
        "Q03-I1": (
            "An invoice is worth %.2f at the median and %.2f on average.",
            _value_where("metric = 'InvoiceValue'", "median_value"),
            _value_where("metric = 'InvoiceValue'", "mean_value"),
        ),
        "Q03-I2": (
            "The median invoice holds %.1f products.",
            _value_where("metric = 'UniqueProducts'", "median_value"),
        ),
        "Q03-I3": (
            "The median customer has %.1f invoices.",
            _value_where("metric = 'CustomerInvoices'", "median_value"),
        ),
    },
    "exception_category_totals": {
        "Q04-I1": ("The exceptions table has %d lines.", "sum(line_rows)"),
        "Q04-I2": (
            "The most frequent category is '%s', with %d lines.",
            _value_where("category_rank = 1", "exception_category"),
            "max(line_rows)",
        ),
    },
    "exception_monthly_profile": {
        "Q04-I3": ("Dated exceptions run from %s to %s.", *_MONTH_SPAN)
    },
    "rfm_distribution_summary": {
        "Q05-I1": (
            "The skewness is %.3f for recency, %.3f for frequency and %.3f for monetary value.",
            *(
                _value_where(
                    f"variable = '{label}'", "coalesce(skewness, double('NaN'))"
                )
                for label in MEASURES
            ),
        ),
        "Q05-I3": (
            "The measures cover %d customers, outliers included.",
            "max(value_count)",
        ),
    },
    "rfm_spearman_matrix": {
        "Q05-I2": (
            "The pair with the closest rank correlation is %s.",
            f"coalesce({_value_where('is_strongest', _CORRELATION_TEXT_EXPR)}, 'undefined, as fewer than two measures vary')",
        ),
    },
    "monetary_concentration": {
        "Q06-I1": (
            "The top tenth of customers brings %.2f percent of all spend.",
            "min(cumulative_share_percent) FILTER (WHERE customer_percent >= 10)",
        ),
        "Q06-I2": (
            "Customer %s has spent the most: %.2f on %d invoices, with a recency of %d days.",
            *(
                _value_where("customer_rank = 1", name)
                for name in ("customer_id", "monetary", "frequency", "recency")
            ),
        ),
        "Q06-I3": ("The cumulative curve runs over all %d customers.", "count(*)"),
    },
    "score_profile": {
        "Q07-I1": (
            "The most common scores are %s, with %d customers.",
            _top_score_combination("customers"),
            "max(customers)",
        ),
        "Q07-I2": (
            "The scores %s have the largest share of spend, %.2f percent.",
            _top_score_combination("total_monetary"),
            "max(monetary_share_percent)",
        ),
        "Q07-I3": (
            "Customers fall into %d of the 125 possible score combinations.",
            "count(*)",
        ),
    },
}


def interpret_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per sentence with its `point_id`, `wording` and source `table`."""

    def render_sentences(table: str) -> DataFrame:
        sentences = {
            point_id: {
                "wording": format_string(template, *map(expr, value_exprs)),
                "table": lit(table),
            }
            for point_id, (template, *value_exprs) in _SENTENCE_TEMPLATES[table].items()
        }
        return summary_rows(results[table], "point_id", sentences)

    return union_all(map(render_sentences, _SENTENCE_TEMPLATES))
