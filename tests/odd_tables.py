"""Small random input tables built from edge-case values, with many ties, blanks and duplicates.

All names, numbers and malformed strings are synthetic test data.
"""

import json
import random

from tests.support import at_minute

ENTERPRISE_NUMBERS = [f"04{n:02d}000123" for n in range(8, 20)] + [
    "0200000123",
    "123456789",
]
ESTABLISHMENT_NUMBERS = [f"20000000{n:02d}" for n in range(10)]
DATES = [
    "01-02-2003",
    " 29-02-2020\t",
    "31-02-2020",
    "2019-12-31",
    "0000-01-01",
    "01-01-0001",
    "1/2/2003",
    "",
    None,
]
NAMES = [
    "Hôtel du Parc",
    "HÔTEL DU PARC!",
    "Hôtel du Parcs",
    "Ho\N{COMBINING CIRCUMFLEX ACCENT}tel",
    "Gîte du Moulin",
    'Le "Coin", \\ bis ',
    "Straße",
    "Quorvantel",
    "宿屋さくら",
    "ab",
    " ",
    "",
    None,
]
ACTIVITY_CODES = ["55100", "55100", "55201", "70290", "01110", " 55100", "5", "", None]
VERSIONS = [
    "2003",
    "2008",
    "2008",
    "2025",
    "2025",
    "93",
    "02025",
    "n.d.",
    "1234567890",
    "",
    None,
]
LEGAL_FORMS = ["014", "14", " 014", "610", "416", "017", "17", "1234", "", None]
STATUSES = ["AC"] * 6 + ["ST", "ac", " AC", "", None]
ADDRESS_PARTS = ["Rue Haute", " Hoogstraat ", "12", "\t", "", None]
CODES_BY_CATEGORY = {
    "Status": STATUSES,
    "JuridicalForm": LEGAL_FORMS,
    "JuridicalSituation": ["000", "012", None],
    "TypeOfEnterprise": ["1", "2", None],
    "Classification": ["MAIN", "MAIN", "SECO", "main", "", None],
    "ActivityGroup": ["001", " 001", "006", None],
    **dict.fromkeys(
        ["Nace2003", "Nace2008", "Nace2025", "NaceCode", "Nace"], ACTIVITY_CODES
    ),
}
ACCOUNTS = "70 60 71 62 630 9901 9904 9905 9906 14P 670/3 54/58 54 5 17 43 10/15 10 100 20/58 10/49 9087".split()
AMOUNTS = [
    "0",
    "-0.00",
    "1",
    "-1",
    "8",
    "16",
    "400",
    "800",
    "800",
    "-160",
    "2000",
    "+3200",
    " 50,5 ",
    "0.005",
    "-2.675",
    "0.004",
    '""7""',
    "1.234,50",
    "1e3",
    "NaN",
    "1234567890123456",
    "5.",
    "",
]
TEXT_ENTRIES = {
    "Entity name": ['Le ""Coin"", bis', ' ""Nord"" ', "Hôtel\rSud", 'a"",""b', ""],
    "Entity number": ["0408.000.123", "0409000123"],
    "Accounting period start date": ["2024-01-01"],
    "Accounting period end date": ["2024-12-31", "2025-12-31", ""],
    "Model code": ["m07-f", "12"],
    "Language": ["fr"],
}
HEADERS = {
    "enterprise.csv": "Status,EnterpriseNumber,JuridicalSituation,JuridicalForm,JuridicalFormCAC,StartDate",
    "denomination.csv": '"Denomination","EntityNumber","Language","TypeOfDenomination"',
    "address.csv": '"Remark","Zipcode","EntityNumber","StreetFR","Box"',
}


class EdgeCaseTableGenerator:
    """Generate all input tables from a single random seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self):
        return {
            **self.registry(),
            "extract_lines": self.extract_lines(),
            "filing_files": self.filing_files(),
            "payloads": self.payloads(),
            "state_events": self.state_events(),
        }

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def written(self, numbers):
        number = self.pick(numbers)
        dotted = f"{number[:4]}.{number[4:7]}.{number[7:]}"
        return self.pick(
            [number, dotted, dotted, f" {dotted}\t"] * 4 + [None, "", " . "]
        )

    def registry(self):
        entities = ENTERPRISE_NUMBERS + ESTABLISHMENT_NUMBERS + ["0999999999"]
        get_codes = CODES_BY_CATEGORY.get

        def make_rows(count, numbers, *pools):
            return [
                (self.written(numbers), *map(self.pick, pools)) for _ in range(count)
            ]

        def make_label_row(category):
            description = self.pick(
                [f"{category} {self.random.randint(1, 9)} " * 6] * 4 + ["", None]
            )
            return (
                category,
                self.pick(get_codes(category)),
                self.pick(["FR", "1", "NL", None]),
                description,
            )

        zipcodes = ["1000"] * 6 + ["1210", "1211", "1000 ", "110", "", None]
        return {
            "enterprises": make_rows(
                30,
                ENTERPRISE_NUMBERS[1:],
                STATUSES,
                get_codes("JuridicalSituation"),
                get_codes("TypeOfEnterprise"),
                LEGAL_FORMS,
                LEGAL_FORMS,
                DATES,
            ),
            "denominations": make_rows(
                90,
                entities,
                ["1", "2", "3", None],
                ["001", "001", "002", "003", None],
                NAMES,
            ),
            "addresses": make_rows(
                60,
                entities,
                ["REGO", "REGO", "SITE", None],
                zipcodes,
                *[ADDRESS_PARTS] * 8,
            ),
            "activities": make_rows(
                400,
                entities,
                get_codes("ActivityGroup"),
                VERSIONS,
                ACTIVITY_CODES,
                get_codes("Classification"),
            ),
            "contacts": make_rows(
                90,
                entities,
                ["ENT", "EST", None],
                ["TEL", "EMAIL", "WEB", "FAX", None],
                ADDRESS_PARTS,
            ),
            "establishments": [
                (
                    self.written(ESTABLISHMENT_NUMBERS),
                    self.written(ENTERPRISE_NUMBERS[:3]),
                    self.pick(DATES),
                )
                for _ in range(80)
            ],
            "branches": [
                (
                    self.written(ESTABLISHMENT_NUMBERS),
                    self.written(ENTERPRISE_NUMBERS),
                    self.pick(DATES),
                )
                for _ in range(12)
            ],
            "code_labels": [
                make_label_row(category)
                for category in CODES_BY_CATEGORY
                for _ in range(12)
            ],
        }

    def extract_lines(self):
        def make_field(column):
            value = (
                self.written(ENTERPRISE_NUMBERS)
                if "Number" in column
                else self.pick(NAMES + ["AC", "C:\\"])
            )
            return "" if value is None else '"' + value.replace('"', '""') + '"'

        def make_line(header):
            fields = [make_field(column) for column in header.split(",")]
            valid_line = ",".join(fields)
            return self.pick(
                [valid_line] * 6
                + [
                    ",".join(fields[:2]),
                    valid_line + ",",
                    valid_line + ',"x"',
                    "",
                    " \t",
                    None,
                ]
            )

        lines = [
            (name, make_line(header))
            for _ in range(25)
            for name, header in HEADERS.items()
        ]
        return [
            *HEADERS.items(),
            ("meta.csv", '"Variable","Value"'),
            ("notes.csv", "a"),
            *lines,
        ]

    def filing_body(self):
        def make_line():
            key = self.pick(ACCOUNTS + list(TEXT_ENTRIES))
            value = self.pick(TEXT_ENTRIES.get(key, AMOUNTS))
            malformed_lines = [
                f"{key},{value}",
                f'"{key}","{value}",""',
                f' "{key}","{value}"',
                f'"{key}","{value}',
                "",
            ]
            return self.pick(
                [f'"{key}","{value}"'] * 80
                + [f'" ""{key}""\t","{value}"', f'""" {key}","1"', *malformed_lines]
            )

        csv_text = self.pick(["\n", "\r\n"]).join(self.some(make_line, 50)) + self.pick(
            ["", "\n", "\r"]
        )
        return self.pick([csv_text] * 12 + ["", None, "<html>busy</html>"])

    def filing_files(self):
        def make_path():
            number = self.pick(ENTERPRISE_NUMBERS)
            year = self.random.randint(2020, 2026)
            name = self.pick(["r1", "r2", "r1-b"])
            invalid_paths = [
                f"{number}/{name}.csv",
                f"{number}/{year}/.csv",
                f"{number}/{year}/{name}.csv\n",
                "a/20245/b.csv",
            ]
            return self.pick([f"{number}/{year}/{name}.csv"] * 30 + invalid_paths)

        paths = sorted({make_path() for _ in range(120)})
        return [
            (path, at_minute(self.random.randint(0, 290_000)), self.filing_body())
            for path in paths
        ]

    def json_object(self, **pools):
        return {
            field: self.pick(pool)
            for field, pool in pools.items()
            if self.random.random() < 0.85
        }

    def json_text(self, value):
        text = json.dumps(value, indent=self.pick([None, 1]))
        return self.pick(
            [text] * 12
            + [f" \n{text}\n", text[:-2], text + " x", text + "}", "null", "7", ""]
        )

    def json_list(self, list_key, **pools):
        items = self.some(lambda: self.json_object(**pools), 5)
        fallback_variants = [
            {list_key: placeholder, "items": items}
            for placeholder in ([], None, "text")
        ]
        return self.json_text(
            self.pick(
                [items, items, {list_key: items}, {"items": items}, *fallback_variants]
            )
        )

    def deposit_listing(self):
        def make_deposit():
            return self.json_object(
                id=["d1", "d2", "d3", None],
                reference=["r1", "r2", "r3", None],
                enterpriseNumber=ENTERPRISE_NUMBERS[:2],
                periodEndDateYear=[2020, 2021, 2024, "2025", 2025, 0, "", "n/a", None],
                periodEndDate=["2023-12-31", "2024-06-30", "", None],
                depositDate=["2025-01-01", "2025-02-01", None],
                migration=[False, False, False, True, "true", 1, None],
            )

        listing = self.json_object(totalElements=[3, None], totalPages=[1]) | {
            "content": self.some(make_deposit, 13)
        }
        return self.json_text(
            self.pick([listing] * 10 + [[listing], {"content": None}, {"content": {}}])
        )

    def statute_page(self):
        def make_deed():
            return self.json_object(
                documentId=["d1", "d2", 3, None],
                documentStatus=["DONE", "DONE", "done"],
                deedDate=["2020-01-02", "", None],
                documentTitle=NAMES,
            )

        return self.json_text(
            self.json_object(totalItems=[0, 3, 6, 20, 20, None])
            | {"statutes": self.some(make_deed, 5)}
        )

    def html_table(self, *pools):
        def make_row():
            cell_template = self.pick(
                [
                    "<td>{}</td>",
                    "<TD>\n {}&nbsp;</TD>",
                    "<td>{}",
                    "<td><b> {} </b></td>",
                ]
            )
            cell_count = self.pick([1, 2, 3, 4, 4])
            return (
                "<tr>"
                + "".join(
                    cell_template.format(self.pick(pool)) for pool in pools[:cell_count]
                )
                + "</tr>"
            )

        classes = self.pick(['"table"', '"wide table"', "table", '"tablette"'])
        hidden_markup = self.pick(
            ["", "<!-- <tr><td>x</td></tr> -->", "<script>'<table><tr><td>x'</script>"]
        )
        return f"<table class={classes}>{hidden_markup}{''.join(self.some(make_row, 6))}</table>"

    def html_page(self, *pools):
        return (
            "<body>"
            + "".join(self.some(lambda: self.html_table(*pools), 3))
            + "</body>"
        )

    def payloads(self):
        officers = (
            ["Dupré, Zoé", "DUPRE ZOE", "Dupr&eacute; &amp; Fils", ""],
            ["Gérant", ""],
            ["01-01-2020"],
        )
        linked_entities = ENTERPRISE_NUMBERS[:9] + [
            "0410.000.123 (Nord)",
            "04100001234",
            "Sud",
            "",
        ]
        links = (
            linked_entities,
            ["Filiale de", "Filiale de", "Participation dans"],
            ["2020"],
        )
        anchors = ['<a href="/n?a&amp;b">x</a>', "<a>x</a>"]
        notices = (["01-01-2020", "01-01-2020", "Date"], ["N1"], ["Statuts"], anchors)
        years = [2024, "2020", "2024", "", None]
        languages = ["fr", "NL", "de", ""]
        models = ["m01", "m01", "MC-1", ""]

        def make_company_page():
            officers_html = self.pick(
                ["<h2>Fonctions</h2>", "<h3>MANDA<b>taires</b></h3>", ""]
            ) + self.html_table(*officers)
            links_html = self.pick(
                ["<h2>Liens</h2>", "<div>Relations</div>"]
            ) + self.html_table(*links)
            return self.pick(["<body>{}</body>"] * 5 + ["<div>{}</div>"]).format(
                officers_html + links_html
            )

        def make_accounts_json():
            urls = ["https://accounts.example/a", "", None]
            aliased_fields = {
                "exerciseYear": years,
                "year": years,
                "language": languages,
                "lang": languages,
            }
            return self.json_list(
                "accounts",
                modelCode=models,
                depositDate=DATES,
                pdfUrl=urls,
                csvUrl=urls,
                **aliased_fields,
            )

        def make_statute_summary():
            fields = "date depositDate type documentType description title url documentUrl".split()
            return self.json_list(
                "statutes", **{field: [field, 12, "", None, None] for field in fields}
            )

        def make_pdf():
            return self.pick(["%PDF-1.4", "é" * 500, "x" * 999, ""])

        sources = {
            "deposits": (30, self.deposit_listing),
            "filing_csv": (70, self.filing_body),
            "deposit_pdf": (40, make_pdf),
            "statute_pdf": (40, make_pdf),
            "statutes": (120, self.statute_page),
            "accounts_json": (15, make_accounts_json),
            "statute_summary": (20, make_statute_summary),
            "accounts_html": (
                25,
                lambda: self.html_page(
                    ["2024", "2023"], languages, ["01-01-2025"], models
                ),
            ),
            "officers": (40, lambda: self.html_page(*officers)),
            "publications": (90, lambda: self.html_page(*notices)),
            "company_page": (30, make_company_page),
        }
        rows = [
            {
                "enterprise_number": self.pick(ENTERPRISE_NUMBERS),
                "source_name": source,
                "resource_id": self.pick(["d1", "d2", "d3", None]),
                "page_no": self.pick([0, 1, 1, 2, 2, 3, 4]),
                "fetched_at": at_minute(self.pick([0, 59, 60, 200])),
                "http_status": self.pick([200] * 12 + [404, 429, 429, None]),
                "content_type": self.pick(
                    ["application/json;charset=UTF-8"] * 9
                    + ["application/pdf", "PDF", None]
                ),
                "body": None if self.random.random() < 0.03 else make_body(),
            }
            for source, (count, make_body) in sources.items()
            for _ in range(count)
        ]
        return self.random.sample(rows, len(rows))

    def state_events(self, count=90, companies=ENTERPRISE_NUMBERS):
        event_types = [
            "enqueue",
            "start",
            "start",
            "success",
            "success",
            "failure",
            "refresh",
        ] * 3 + ["interrupt", "other"]
        events = [
            (
                event_id,
                at_minute(self.random.randint(0, 25)),
                self.pick([*companies, None]),
                self.pick(event_types),
                self.pick([0, 1, 5, None]),
                self.pick(["timeout", "é" * 250, "interrupted", None]),
            )
            for event_id in range(count)
        ]
        return self.random.sample(events + events[:9], count + 9)
