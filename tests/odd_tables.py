"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from decimal import Decimal
from math import inf, nan

from tests.support import at, customer, line
from tillmark.sources.schemas import EXCEPTIONS_HEADER, SALES_HEADER, TILL_HEADER

EDGE_CASE_TEXTS = [
    'a 12" plate, "boxed"',
    "left\\right\\",
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "  padded\t",
    "NULL",
    "",
    None,
    "#hash \N{CANDLE} đèn",
    '"',
    "long " * 4000,
]


def invoice_lines() -> list[tuple]:
    rng = random.Random(1)
    base_rows = [
        line(
            invoice=str(100 + n // 3),
            customer=str(rng.choice([7, 7, 7, *range(8, 30)])),
            quantity=rng.choice([1, 1, 2, 12]),
            price=rng.choice(["0.10", "2.50", "7.35"]),
            sold=f"2024-{1 + n // 45:02d}-{1 + n // 3 % 28:02d} {n % 24:02d}:30",
            product=rng.choice("PQRp"),
            country=rng.choice(["Norland", "Norland", "norland", "Sudmark ", "Östria"]),
        )
        for n in range(135)
    ]
    redelivered_rows = [(*row[:-1], at("2024-05-02")) for row in base_rows[::9]]
    return [
        *base_rows,
        *redelivered_rows,
        *[base_rows[0]] * 70,
        (*base_rows[0][:-1], at("2024-03-02")),
        *(
            line(invoice="200", customer="007", text=text, sold="2024-02-03")
            for text in EDGE_CASE_TEXTS
        ),
        *(
            line(invoice=invoice_no, quantity=-2)
            for invoice_no in ("C1", "c2", " C3", "\tC4", "\N{NO-BREAK SPACE}C5", "A6")
        ),
        *(
            line(invoice=invoice_no)
            for invoice_no in ("C7", " 8", "8", "", "B9", "D9", None)
        ),
        *(line(invoice="300", quantity=quantity) for quantity in (0, None, -(2**31))),
        *(
            line(invoice="301", price=price, product=None)
            for price in ("0.00", "-3.00", None)
        ),
        line(invoice="C302", quantity=None, price=None, sold=None, country=None),
        line(
            invoice="303",
            customer="rich",
            quantity=2**31 - 1,
            price="9999999999.99",
            country="Aurum",
        ),
        line(invoice="304", customer=None),
        line(invoice="305", sold=None),
        line(invoice="306", customer="", country=""),
        line(invoice="307", product=None, text="swap", country=None),
        line(invoice="307", product="swap", text=None, country=None),
        line(invoice="308", customer="b", product=None),
        line(invoice="308", customer="c"),
        line(invoice="309", customer="b", sold="2024-01-31 23:59"),
        line(invoice="309", customer="b", sold="2024-03-01", received="2024-04-20"),
        line(invoice="310", customer="late", sold="2024-02-10", received="2024-05-20"),
        line(invoice="311", customer="9" * 25, sold="2024-05-01 00:00"),
    ]


def customer_rfm() -> list[tuple]:
    rng = random.Random(2)
    tied_rows = [
        customer(
            str(n),
            *map(
                rng.choice,
                ([0, 3, 3, 40, 300], [1, 1, 1, 2, 9], [0.1, 5, 5, 80.35, n + 1]),
            ),
        )
        for n in range(61)
    ]
    return [
        *tied_rows,
        customer("007", 3, 1, "9999999999.99"),
        customer("\N{CANDLE}", 3, 1, 5, last=None),
        customer("\N{FULLWIDTH LATIN CAPITAL LETTER A}", 3, 1, 5),
        customer("", 3, 1, 5),
        customer("no recency", None, 1, 5),
        customer("no frequency", 1, None, 5),
        customer("no spend", 1, 1, None),
        customer("impossible", -1, 0, -4),
    ]


def scaled_features() -> list[tuple]:
    rng = random.Random(3)
    base_rows = [
        (str(n), candidate, n % 3 + rng.random() / 2, float(n % 2), rng.expovariate(1))
        for candidate in ("STANDARD_RAW", "LOG_STANDARD", "ROBUST_RAW")
        for n in range(58)
    ]
    return [
        *base_rows,
        *[base_rows[60]] * 90,
        ("58", "LOG_STANDARD", nan, 0.0, 0.0),
        ("59", "LOG_STANDARD", 0.0, -inf, None),
        ("60", "LOG_STANDARD", -0.0, 0.0, 4000.0),
        ("unknown", "LOG_STANDARD", 0.0, 0.0, 0.0),
        ("1", "OTHER", 1.0, 1.0, 1.0),
        ("2", "OTHER", 1.0, 1.0, 1.0),
        ("3", "OTHER", 2.0, 2.0, 2.0),
    ]


def cluster_labels() -> list[tuple]:
    def make_labels(
        candidate: str, k: int, seed: int, ids: range, label_fn
    ) -> list[tuple]:
        return [(str(n), candidate, k, seed, label_fn(n)) for n in ids]

    primary_labels = make_labels(
        "LOG_STANDARD", 4, 42, range(61), lambda n: 3 if n == 60 else n % 3
    )
    return [
        *primary_labels,
        *[primary_labels[0]] * 100,
        ("unknown", "LOG_STANDARD", 4, 42, 0),
        *make_labels(
            "LOG_STANDARD", 4, 7, range(61), lambda n: 0 if n == 60 else 3 - n % 3
        ),
        *make_labels("LOG_STANDARD", 4, 0, range(5, 50), lambda n: n % 2),
        *make_labels("STANDARD_RAW", 2, 42, range(20), lambda n: 0),
        *make_labels("STANDARD_RAW", 2, 7, range(20, 40), lambda n: n % 4 - 1),
        *make_labels("STANDARD_RAW", 2, 0, range(19, 21), lambda n: n % 2),
        *make_labels("OTHER", 2, 42, range(1, 4), lambda n: n // 3),
        *make_labels("ROBUST_RAW", 3, 42, range(3), lambda n: 9),
    ]


def model_centers() -> list[tuple]:
    return [
        ("LOG_STANDARD", 4, 3, 0.0, 0.0, 1.0),
        ("LOG_STANDARD", 4, 1, 0.0, 0.0, 1.0),
        ("LOG_STANDARD", 4, 0, 2.0, 1.0, 1.0),
        ("LOG_STANDARD", 4, 2, -90.0, 0.0, 0.0),
        ("LOG_STANDARD", 2, 0, nan, 0.0, 0.0),
        ("LOG_STANDARD", 2, 1, 1.0, 1.0, 1.0),
        ("OTHER", 2, 0, 2.0, 2.0, 2.0),
        ("OTHER", 2, 1, 0.0, 0.0, 0.0),
        ("WITHOUT_POINTS", 1, 0, 0.0, 0.0, 0.0),
    ]


def search_metrics() -> list[tuple]:
    rng = random.Random(4)

    def sample_metric(*values: float) -> float | None:
        return rng.choice([*values] * 8 + [None, nan, inf])

    metric_rows = [
        (
            search_id,
            candidate,
            k,
            sample_metric(9.0, 5.0, 4.0),
            sample_metric(0.3, 0.5),
            sample_metric(0.8, 0.9),
            sample_metric(10.0, 20.0),
        )
        + (
            sample_metric(0.005, 0.01, 0.2),
            sample_metric(2.0, 3.0),
            sample_metric(0.79, 0.8, 1.0),
            sample_metric(0.59, 0.6),
        )
        for search_id in range(8)
        for candidate in ("STANDARD_RAW", "LOG_STANDARD", "ROBUST_RAW", "A", "B")
        for k in rng.sample(range(2, 11), rng.choice([1, 2, 6]))
    ]
    return metric_rows + metric_rows[:20]


def question_registry() -> list[tuple]:
    charts = [
        "Line chart",
        "HORIZONTAL BAR CHART",
        " Histogram +\tboxplot;",
        "Stacked bar chart",
        "Heatmap",
    ]
    charts += ["Pareto chart", "Profile heatmap"]

    def make_question(
        run_id: int,
        n: int,
        chart: str | None,
        status: str | None = "TECHNICALLY PASS, UNREAD",
    ) -> tuple:
        return (
            run_id,
            f"Q0{n}",
            f"Question {n}?",
            None,
            f"t{n}.csv",
            f"F{n}",
            f"f{n}.png",
            chart,
            "desk",
            status,
        )

    return [
        *(
            make_question(run_id, n, charts[n - 1])
            for run_id in (1, 2)
            for n in range(1, 8)
        ),
        make_question(2, 1, "3D surface + Table"),
        *(make_question(3, n, None) for n in range(1, 6)),
        make_question(3, 6, "", status="technically pass"),
        make_question(4, 9, None, status=None),
        (5, "Q01", *[None] * 8),
    ]


def statement_registry() -> list[tuple]:
    claims_by_run = {
        1: "\N{CANDLE} 0.1 is Recency and Monetary, coefficient 0.1; it is A and B, coefficient 0.1 ($1).",
        2: "ĐÓ LÀ frequency\nVÀ  MONETARY,HỆ SỐ 0.915",
        3: "The pair is Recency and Frequency, coefficient -1.",
        4: "Recency and Frequency correlate at 0.5.",
        5: None,
        6: "It is Recency and Monetary, coefficient 0.2",
    }
    texts = [
        "Because results indicate it.",
        "Rain LEADS TO sales; it causes joy.",
        "lead  to écause_ result in",
    ]
    return [
        *(
            (
                run_id,
                f"Q0{n}",
                f"Q0{n}-{kind[0].upper()}1",
                kind,
                texts[n % 3],
                f"t{n}.csv",
            )
            for run_id in (1, 2, 3)
            for n in range(1, 8)
            for kind in ("interpretation", "limitation")
            if (run_id, n, kind) != (3, 2, "limitation")
        ),
        *[
            (run_id, "Q05", "Q05-I2", "interpretation", text, None)
            for run_id, text in claims_by_run.items()
        ]
        * 2,
        (1, "Q01", "Q01-I3", "interpretation", "\N{CANDLE}" * 10, "gone.csv"),
    ]


def registry_patches() -> list[tuple]:
    def make_patch(
        patch_id: int, target: tuple, value: str | None, issued_at: str = "2024-03-01"
    ) -> tuple:
        return patch_id, *target, value, "typo" if patch_id % 2 else None, at(issued_at)

    conflicting_patches = [
        make_patch(
            100 - n, (1, "Q01", "question"), f"v{n // 2}", f"2024-03-0{1 + n % 3}"
        )
        for n in range(40)
    ]
    return [
        *conflicting_patches,
        *conflicting_patches[:5],
        make_patch(1, (1, "Q02", "dataset"), "clean"),
        make_patch(2, (1, "Q02", "figure_id"), "F2"),
        make_patch(3, (1, "Q03", "table_path"), "other.csv"),
        make_patch(4, (1, "Q03", "table_path"), None, "2024-03-02"),
        make_patch(5, (1, "Q03", "table_path"), "t3.csv", "2024-03-03"),
        make_patch(6, (1, "Q03", "Question"), None),
        make_patch(7, (2, "Q01", "question"), "twice"),
        make_patch(8, (9, "Q01", "question"), "nowhere"),
    ]


def run_correlations() -> list[tuple]:
    return [
        (1, 2, "Recency", "Monetary", 0.1),
        (1, 1, "monetary", "recency", -0.41249),
        (2, 1, "Monetary", "Frequency", 0.914529),
        (3, 1, "Recency", "Frequency", nan),
        (3, 2, "Frequency", "Recency", -1.0),
        (6, 1, "Recency", "Monetary", None),
        (6, 2, "Recency", "Monetary", 0.2),
    ]


def run_outputs() -> list[tuple]:
    files = [
        f"{prefix}{n}.{suffix}"
        for n in range(1, 8)
        for prefix, suffix in (("t", "csv"), ("f", "png"))
    ]
    return [
        *(
            (n, 1, path, at("2024-01-05"), 10, True, 3 if "csv" in path else None)
            for n, path in enumerate(files)
        ),
        (20, 2, "t1.csv", at("2024-03-01"), None, None, None),
        (21, 2, "t1.csv", at("2024-01-01"), 10, True, 3),
        (23, 2, "t2.csv", at("2024-02-01"), 10, True, 0),
        (22, 2, "t2.csv", at("2024-02-01"), 10, True, 3),
        (24, 2, "t3.csv", at("2024-02-01"), 10, True, None),
        (25, 2, "f1.png", at("2024-02-01"), 0, False, None),
        (26, 2, "f2.png", at("2024-02-01"), 10, None, None),
    ]


def make_delivery_row(
    file_id: int,
    content: str | bytes | None,
    rows=1,
    dataset="eligible",
    path=None,
    customers=None,
) -> tuple:
    required_columns = EXCEPTIONS_HEADER if dataset == "exceptions" else SALES_HEADER
    data = content.encode() if isinstance(content, str) else content
    return (
        file_id,
        path or f"{file_id}.csv",
        dataset,
        at("2024-01-01"),
        [*required_columns, required_columns[0]],
        rows,
        customers,
        data,
    )


def make_sales_csv(*records: str, end: str = "\n") -> str:
    return end.join([",".join(SALES_HEADER), *records])


def make_sale_record(
    invoice="1",
    text="lamp",
    quantity="6",
    date="2024-01-10 08:00:00",
    customer="007",
    amount="6.60",
) -> str:
    return f"{invoice},P,{text},{quantity},{date},1.10,{customer},Norland,{amount}"


def export_files() -> list[tuple]:
    quoted_texts = [
        '"' + text.replace('"', '""') + '"'
        for text in EDGE_CASE_TEXTS
        if text is not None
    ]
    quantities = [
        "6.0",
        "+6",
        "-6",
        "0",
        "1e3",
        "NaN",
        " 6",
        "6.",
        ".5",
        '"6,5"',
        '"6\n"',
        "",
    ]
    quantities += ["\N{ARABIC-INDIC DIGIT SIX}"]
    dates = [
        "2024-02-30 08:00:00",
        "2024-1-10 08:00:00",
        "2024-01-10",
        "2024-01-10 24:00:00",
        "2024-03-10 02:30:00",
    ]
    flag_cases = [
        "TRUE,true,0",
        "True,,",
        "1,tRue,true",
        " true,False,true",
        ",,",
        "true",
    ]
    exceptions_csv = "\n".join(
        [
            ",".join(EXCEPTIONS_HEADER),
            *(f"C1,P,,1,1,Norland,{flags}" for flags in flag_cases),
        ]
    )
    reordered_csv = (
        "Till,"
        + ",".join(SALES_HEADER[::-1])
        + "\n4,"
        + ",".join(make_sale_record("2").split(",")[::-1])
    )
    return [
        make_delivery_row(
            1,
            (
                "\r\n"
                + make_sales_csv(
                    make_sale_record(), "", make_sale_record(), "", end="\r\n"
                )
            ).encode("utf-8-sig"),
            2,
            customers=1,
        ),
        make_delivery_row(
            2,
            make_sales_csv(
                *(make_sale_record(text=text, customer="7") for text in quoted_texts)
            ),
            len(quoted_texts),
        ),
        make_delivery_row(
            3,
            make_sales_csv(
                *(make_sale_record(quantity=quantity) for quantity in quantities)
            ),
            len(quantities),
        ),
        make_delivery_row(
            4,
            make_sales_csv(*(make_sale_record(date=date) for date in dates)),
            len(dates),
            "clean",
        ),
        make_delivery_row(
            5,
            make_sales_csv(
                make_sale_record(" c1"),
                make_sale_record("", customer='""'),
                "9,P",
                " ",
                '""',
            ),
            5,
        ),
        make_delivery_row(6, reordered_csv),
        make_delivery_row(
            7,
            make_sales_csv(
                make_sale_record(
                    text='12" plate', date="2024-04-01 23:59:59", customer="8"
                )
            ),
        ),
        make_delivery_row(8, make_sales_csv(), 0, customers=0),
        make_delivery_row(
            9,
            make_sales_csv(
                *(
                    make_sale_record(str(n // 7), customer=str(n % 40))
                    for n in range(4100)
                )
            ),
            4100,
            customers=40,
        ),
        make_delivery_row(10, None),
        make_delivery_row(11, b""),
        make_delivery_row(12, "\N{ZERO WIDTH NO-BREAK SPACE}\n\n"),
        make_delivery_row(
            13, make_sales_csv(make_sale_record(text="café")).encode("latin-1")
        ),
        make_delivery_row(14, make_sales_csv(make_sale_record() + ",")),
        make_delivery_row(15, make_sales_csv(make_sale_record(text='"never closed'))),
        make_delivery_row(16, make_sales_csv(make_sale_record(text='"closed" early'))),
        make_delivery_row(17, 'InvoiceNo,"InvoiceNo"\n1,2'),
        make_delivery_row(18, "Quantity,invoiceno,\n1,2,3", customers=0),
        make_delivery_row(19, make_sales_csv(make_sale_record()), 2),
        make_delivery_row(20, make_sales_csv(make_sale_record()), customers=2),
        make_delivery_row(21, exceptions_csv, len(flag_cases), "exceptions"),
        make_delivery_row(
            22, exceptions_csv, len(flag_cases), "exceptions", path="replaced.csv"
        ),
        make_delivery_row(
            23,
            make_sales_csv(make_sale_record("23")),
            dataset="clean",
            path="replaced.csv",
        ),
        *(
            make_delivery_row(
                n, make_sales_csv(make_sale_record(str(n))), path="resent.csv"
            )
            for n in range(30, 45)
        ),
        make_delivery_row(45, None, path="resent.csv"),
    ]


def make_handover_row(
    handover_id: int,
    who="a",
    invoice="1",
    sold="2024-01-10",
    quantity=2,
    price="0.125",
    amount="0.25",
):
    return (
        handover_id,
        invoice,
        None,
        quantity,
        at(sold),
        price and Decimal(price),
        who,
        amount and Decimal(amount),
    )


def handovers() -> list[tuple]:
    declared_counts = {1: (26, 12), 2: (1, None), 3: (0, 0), 4: (5, 1), 5: (3, 2)}
    return [
        (handover_id, *declared_counts.get(handover_id, (None, None)))
        for handover_id in range(1, 14)
    ]


def handover_lines() -> list[tuple]:
    valid_rows = [
        make_handover_row(
            1, f"{n % 10}", f"{n % 7}", f"2024-02-{n + 1:02}", amount=f"{n}.005"
        )
        for n in range(22)
    ]
    valid_rows += [
        *valid_rows[:2],
        make_handover_row(1, "01", " 1", amount="9999.999"),
        make_handover_row(1, 'a,"b\n'),
    ]
    invalid_cases = [
        {"who": None},
        {"invoice": None},
        {"sold": None},
        {"quantity": 0},
        {"price": None},
        {"amount": "-1"},
    ]
    invalid_cases += [
        {"invoice": "\t c7"},
        {"who": None, "invoice": "C1", "quantity": None, "price": "0"},
    ]
    invalid_rows = [
        make_handover_row(handover_id, **overrides)
        for handover_id, overrides in enumerate(invalid_cases, 6)
    ]
    return [
        *valid_rows,
        *invalid_rows,
        *(make_handover_row(handover_id) for handover_id in (2, 5, *range(5, 14), 99)),
    ]


def handover_customers() -> list[tuple]:
    valid_fields = "a", at("2024-01-10"), 1, 1
    return [
        (2, *valid_fields, 0.25000000001),
        *[(5, *valid_fields, 0.5)] * 2,
        (6, *valid_fields, 0.25),
        (6, "a", None, 2, 1, nan),
        (7, "a ", *valid_fields[1:], 0.25),
        (8, *valid_fields[:3], 2, inf),
    ]


def make_till_file_row(
    file_id: int,
    content: str | bytes | None,
    rows: int = 1,
    required_columns=("InvoiceNo",),
) -> tuple:
    return (
        file_id,
        f"{file_id}.csv",
        list(required_columns),
        rows,
        content.encode() if isinstance(content, str) else content,
    )


def raw_files() -> list[tuple]:
    """Return rows for synthetic malformed CSV files."""
    header = ",".join(TILL_HEADER)
    records = [
        '007,P,"a ""b"",\r\nc" d"e, 6 ,1/5/2024 9:05,.00125,0012,Norland',
        'C1, "P",12" pipe\\,-1.5e2,2024-02-29T08:26:59,+2.,"",',
        '2,P,"x" ,NaN,2/30/2024,1e999',
        "3,P,a\rb,0x10,2024-1-5,1d,,",
        "4,,,1_0,01/05/2024 24:00, ",
    ]
    return [
        make_till_file_row(
            1,
            "\N{ZERO WIDTH NO-BREAK SPACE}\r\n" + "\r\n\r\n".join([header, *records]),
            5,
            TILL_HEADER,
        ),
        make_till_file_row(
            2, '"UnitPrice","Till","InvoiceNo"\n"1.5","x","9"\n"1.5","x","9"\n', 2
        ),
        make_till_file_row(
            3,
            "InvoiceNo,Quantity\n"
            + "".join(f'"{n}\n"{"!" * 40},{n}\n' for n in range(4500)),
            4500,
        ),
        make_till_file_row(4, header, 0),
        make_till_file_row(5, None),
        make_till_file_row(6, b"InvoiceNo\n\xff"),
        make_till_file_row(7, ""),
        make_till_file_row(8, "\n\r\n"),
        make_till_file_row(9, 'InvoiceNo\n1,2\n"open""\n'),
        make_till_file_row(10, "InvoiceNo\n1,\n"),
        make_till_file_row(11, "InvoiceNo,InvoiceNo\n1,2"),
        make_till_file_row(12, "Quantity\n1"),
        make_till_file_row(13, 'InvoiceNo\n"1\n2"\n', 2),
    ]


EDGE_CASE_TABLES = {
    build.__name__: build()
    for build in (
        invoice_lines,
        export_files,
        customer_rfm,
        scaled_features,
        cluster_labels,
        model_centers,
        search_metrics,
        question_registry,
        statement_registry,
        registry_patches,
        run_correlations,
        run_outputs,
        handovers,
        handover_lines,
        handover_customers,
        raw_files,
    )
}
