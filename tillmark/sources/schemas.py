"""Schemas of the library's input tables."""

# Monetary types chosen by the library preserve fractions of a cent.
MONEY_SCALE = 10
PRICE, AMOUNT, TOTAL = (
    f"decimal({precision},{MONEY_SCALE})" for precision in (20, 31, 38)
)

_LINE_SCHEMA = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(12,2)",
    "customer_id": "string",
    "country": "string",
}
_PRICED_LINE_SCHEMA = {
    **_LINE_SCHEMA,
    "unit_price": PRICE,
    "transaction_amount": AMOUNT,
}
_SCALED_FEATURES_SCHEMA = {
    "recency_scaled": "double",
    "frequency_scaled": "double",
    "monetary_scaled": "double",
}

TABLE_SCHEMAS = {
    "invoice_lines": {**_LINE_SCHEMA, "received_at": "timestamp_ntz"},
    "clean_lines": _PRICED_LINE_SCHEMA,
    "eligible_lines": _PRICED_LINE_SCHEMA,
    "exception_lines": {
        **{
            name: dtype
            for name, dtype in _LINE_SCHEMA.items()
            if name not in ("description", "customer_id")
        },
        "is_cancellation": "boolean",
        "is_negative_quantity": "boolean",
        "is_invalid_unit_price": "boolean",
    },
    "export_files": {
        "file_id": "bigint",
        "file_path": "string",
        "dataset": "string",
        "received_at": "timestamp_ntz",
        "required_columns": "array<string>",
        "expected_rows": "bigint",
        "expected_customers": "bigint",
        "file_bytes": "binary",
    },
    "delivery_manifest": {
        "file_id": "bigint",
        "file_path": "string",
        "dataset": "string",
        "expected_rows": "bigint",
        "expected_customers": "bigint",
    },
    "customer_rfm": {
        "customer_id": "string",
        "last_purchase_date": "timestamp_ntz",
        "recency": "bigint",
        "frequency": "bigint",
        "monetary": "decimal(28,2)",
    },
    "scaled_features": {
        "customer_id": "string",
        "candidate": "string",
        **_SCALED_FEATURES_SCHEMA,
    },
    "cluster_labels": {
        "customer_id": "string",
        "candidate": "string",
        "k": "int",
        "random_state": "int",
        "cluster_id": "int",
    },
    "model_centers": {
        "candidate": "string",
        "k": "int",
        "cluster_id": "int",
        **_SCALED_FEATURES_SCHEMA,
    },
    "search_metrics": {
        "search_id": "bigint",
        "candidate": "string",
        "k": "int",
        "inertia": "double",
        "silhouette": "double",
        "davies_bouldin": "double",
        "calinski_harabasz": "double",
        "min_cluster_ratio": "double",
        "imbalance_ratio": "double",
        "mean_ari": "double",
        "min_ari": "double",
    },
    "question_registry": {
        "run_id": "bigint",
        "question_id": "string",
        "question": "string",
        "dataset": "string",
        "table_path": "string",
        "figure_id": "string",
        "figure_path": "string",
        "chart_type": "string",
        "owner_code": "string",
        "technical_status": "string",
    },
    "statement_registry": {
        "run_id": "bigint",
        "question_id": "string",
        "point_id": "string",
        "kind": "string",
        "wording": "string",
        "source_table": "string",
    },
    "registry_patches": {
        "patch_id": "bigint",
        "run_id": "bigint",
        "question_id": "string",
        "field_name": "string",
        "new_value": "string",
        "reason": "string",
        "issued_at": "timestamp_ntz",
    },
    "run_correlations": {
        "run_id": "bigint",
        "row_no": "int",
        "variable1": "string",
        "variable2": "string",
        "spearman": "double",
    },
    "run_outputs": {
        "check_id": "bigint",
        "run_id": "bigint",
        "file_path": "string",
        "checked_at": "timestamp_ntz",
        "size_bytes": "bigint",
        "readable": "boolean",
        "row_count": "bigint",
    },
    "handovers": {
        "handover_id": "bigint",
        "expected_rows": "bigint",
        "expected_customers": "bigint",
    },
    "handover_lines": {
        "handover_id": "bigint",
        **{
            name: dtype
            for name, dtype in _PRICED_LINE_SCHEMA.items()
            if name not in ("description", "country")
        },
    },
    "handover_customers": {
        "handover_id": "bigint",
        "customer_id": "string",
        "last_purchase_date": "timestamp_ntz",
        "recency": "bigint",
        "frequency": "bigint",
        "monetary": "double",
    },
    "raw_files": {
        "file_id": "bigint",
        "file_path": "string",
        "required_columns": "array<string>",
        "expected_rows": "bigint",
        "file_bytes": "binary",
    },
    "till_manifest": {
        "file_id": "bigint",
        "file_path": "string",
        "expected_rows": "bigint",
    },
}

# Header columns of delivered sales files, raw till files and delivered exception files.
SALES_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
    "TransactionAmount",
)
TILL_HEADER = SALES_HEADER[:-1]
EXCEPTIONS_HEADER = (
    "InvoiceNo",
    "StockCode",
    "InvoiceDate",
    "Quantity",
    "UnitPrice",
    "Country",
    "IsCancellation",
    "IsNegativeQuantity",
    "IsInvalidUnitPrice",
)


def ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items())


def widen_decimal_type(dtype: str) -> str:
    """Widen a decimal type's scale to `MONEY_SCALE`, preserving its integer digits. Other types are unchanged."""
    if not dtype.startswith("decimal"):
        return dtype
    precision, scale = map(
        int, dtype.removeprefix("decimal(").removesuffix(")").split(",")
    )
    return f"decimal({precision - scale + MONEY_SCALE},{MONEY_SCALE})"
