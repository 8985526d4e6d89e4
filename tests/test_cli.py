"""End-to-end CLI tests, from registry extract to financial history. The company data is synthetic."""

from firmlake.cli import main
from tests.support import (
    body,
    filing,
    html_table,
    make_response,
    collect_tuples,
    write_extract,
    write_tables,
    write_tree,
)

ENTERPRISE_NUMBER = "0400000001"


def test_pipeline_runs_end_to_end_from_extract_to_history(lake, tmp_path, capsys):
    registry = dict.fromkeys(
        ("addresses", "contacts", "establishments", "branches", "code_labels"), []
    ) | {
        "enterprises": [("0400.000.001", "AC")],
        "denominations": [("0400.000.001", "1", "001", "Hôtel Exemple")],
        "activities": [("0400.000.001", "001", "2025", "55100", "MAIN")],
    }
    responses = [
        make_response(
            ENTERPRISE_NUMBER,
            "deposits",
            {"content": [{"id": "d1", "periodEndDateYear": 2024}]},
        ),
        make_response(
            ENTERPRISE_NUMBER,
            "filing_csv",
            body({"70": 200, "9904": 50}),
            resource_id="d1",
        ),
        make_response(
            ENTERPRISE_NUMBER,
            "officers",
            html_table([("Exemple, Ana", "Gérante", "2020")], " class=table"),
        ),
    ]
    payload_args = [
        "--payloads",
        write_tables(tmp_path, {"payloads": responses}) + "/payloads.parquet",
    ]
    filings_dir = write_tree(
        tmp_path / "filings", {"9/2024/latin.csv": "Gîte".encode("latin-1")}
    )
    pdf_dir = write_tree(
        tmp_path / "pdfs", {f"{ENTERPRISE_NUMBER}_2024_d1.pdf": b"%PDF-\xff"}
    )
    (tmp_path / "names.txt").write_text("exemple\n")
    commands = [
        [
            "build",
            "--stage",
            "bronze",
            "--extract",
            write_extract(tmp_path / "extract", registry),
        ],
        [
            "merge",
            write_extract(
                tmp_path / "later", {"enterprises": [("0400.000.002", "ST")]}
            ),
        ],
        ["documents"],
        ["search", "HÔTEL"],
        ["index"],
        ["search", "HÔTEL"],
        ["find", "--status", "AC", "--nace-code", "55100", "--started", "", "2030"],
        ["match", str(tmp_path / "names.txt")],
        ["build", "--stage", "silver"],
        ["lookup", ENTERPRISE_NUMBER],
        ["enqueue"],
        ["acquire", *payload_args, "--now", "2027-01-01"],
        ["enqueue"],
        ["history", "--since", "2027-01-01"],
        ["refresh", *payload_args],
        ["archive", *payload_args],
        ["officers", *payload_args],
        ["load", filings_dir],
        ["damage"],
        ["history", "--incremental", "--filings", filings_dir],
        ["archive-folder", pdf_dir, "--kind", "deposit"],
        [
            "restore",
            str(tmp_path / "restored"),
            f"deposit/{ENTERPRISE_NUMBER}_2024_d1.pdf",
        ],
        ["verify"],
        ["lodging", *payload_args, "--step", "history"],
        ["dossiers", ENTERPRISE_NUMBER, "--year", "2024"],
        ["progress"],
        ["superseded"],
        ["stream", "health", "--inbox", str(tmp_path / "payloads*")],
    ]
    assert [main([*command, "--lake", lake.root]) for command in commands] == [0] * len(
        commands
    )
    stdout = capsys.readouterr().out
    assert (
        stdout.count("|Hôtel Exemple|") == 5 and '"selected_reference":"d1"' in stdout
    )
    assert "|9/2024/latin.csv|" in stdout and "|written|" in stdout
    assert collect_tuples(lake.companies.read(), "enterprise_number", "status") == [
        (ENTERPRISE_NUMBER, "AC"),
        ("0400000002", "ST"),
    ]
    assert collect_tuples(
        lake.state.read(), "status", "filings_count", "nace_codes"
    ) == [("done", 1, ["55100"])]
    assert collect_tuples(lake.history.read(), "years.ratios.net_margin_pct") == [
        ([25.0],)
    ]
    assert lake.officers.read().count() == 1
    assert lake.fetch_health.read().count() == len(responses)


def test_lists_queries_and_writes_query_output(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "notary_candidates" in capsys.readouterr().out
    data_dir = write_tables(tmp_path, {"enterprises": [(ENTERPRISE_NUMBER, "AC")]})
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["query", "notary_candidates", "--data", data_dir, "--output", output_path]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(output_path)) == [
        (ENTERPRISE_NUMBER, None)
    ]


def test_query_accepts_parameters(spark, tmp_path):
    files = [
        filing(f"{ENTERPRISE_NUMBER}/{year}/a.csv", {"70": 1}) for year in (2022, 2023)
    ]
    data_dir = write_tables(tmp_path, {"filing_files": files})

    def run_query(name, *options):
        assert (
            main(
                [
                    "query",
                    name,
                    "--data",
                    data_dir,
                    "--output",
                    str(tmp_path / name),
                    *options,
                ]
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / name))

    assert collect_tuples(
        run_query("select_filing", "--year", "2022"), "fiscal_year"
    ) == [(2022,)]
    assert run_query("compare_companies", "--years", "2022", "2023").columns[2:] == [
        "y2022",
        "y2023",
    ]


def test_missing_input_returns_nonzero_exit_code(lake):
    assert main(["enqueue", "--lake", lake.root]) == 1
