import re

import pytest

from valuerank.cli import main
from valuerank.sources.store import Store

FILES = {
    "models": ["m1,A,One,007,2024-01-01,8,100", "m2,B,Two,1,2024-01-01,8,200"],
    "benchmarks": ["m1,MMLU,80,u,2024-01-01", "m2,MATH,60,u,2024-01-01"],
    "pricing": ["m1,0.5,0.5,USD,2024-01-01,u", "m2,1,1,USD,2024-01-01,u"],
}


def csv_options(directory, files):
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text("\n".join(["header", *lines]))
    return [f"--{name}={directory}/{name}.csv" for name in FILES]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("cli")
    assert (
        main(["load", *csv_options(directory, FILES), f"--store={directory}/store"])
        == 0
    )
    return f"--store={directory}/store"


@pytest.mark.parametrize(
    ("command", "datasets"),
    [
        (["reports", "--format=csv"], 6),
        (["charts", "--ids", "03", "06"], 2),
        (["site"], 6),
        (["evaluate", "--replicates=3"], 1),
    ],
)
def test_publishing_commands(spark, store, tmp_path, command, datasets, caplog):
    assert main([*command, f"--store={tmp_path}/absent", f"--output={tmp_path}"]) == 1
    assert "No store at" in caplog.text
    assert main([*command, store, f"--output={tmp_path}"]) == 0
    assert len(Store(spark, str(tmp_path)).latest().datasets) == datasets


def test_reads_arguments_from_file(spark, store, tmp_path):
    args_file = tmp_path / "settings.txt"
    args_file.write_text(
        f"{store}\n--output={tmp_path}/out\n--category=all=MMLU,MATH\n--tier-bounds\n0.5\n0.6"
    )
    assert main(["reports", f"@{args_file}"]) == 0
    snapshot = Store(spark, f"{tmp_path}/out").latest()
    assert [row.category for row in snapshot.read("category_rankings").collect()] == [
        "all",
        "all",
    ]
    assert {row.price_tier for row in snapshot.read("best_per_tier").collect()} == {
        "budget",
        "premium",
    }


def test_invalid_input_fails_load_but_allows_salvage_and_append(
    spark, tmp_path, capsys
):
    store_arg = f"--store={tmp_path}/store"
    options = csv_options(tmp_path, FILES | {"pricing": ["m1,-1,1,USD,2024-01-01,u"]})
    assert main(["load", "--multi-line", *options, store_arg]) == 1
    assert main(["salvage", *options, store_arg]) == 0
    assert main(["dataset", f"{tmp_path}/store", "pricing_csv_quarantine"]) == 0
    assert "m1,-1,1" in capsys.readouterr().out
    csv_options(tmp_path, FILES)
    assert (
        main(
            ["append", "--table=pricing", f"--input={tmp_path}/pricing.csv", store_arg]
        )
        == 0
    )
    assert Store(spark, f"{tmp_path}/store").latest().read("pricing").count() == 2


def test_feed_commands(spark, odd_dir, empty_dir, tmp_path):
    data_arg = f"--data={odd_dir}"
    store_arg = f"--store={tmp_path}/store"
    assert main(["adopt", data_arg, store_arg]) == 0
    assert main(["audit", data_arg, store_arg]) == 1
    assert main(["audit", f"--data={empty_dir}", store_arg]) == 0
    assert main(["merge", "--table=models", data_arg, store_arg]) == 0
    assert (
        main(
            [
                "stream",
                "latest-pricing",
                data_arg,
                store_arg,
                f"--output={tmp_path}/live",
            ]
        )
        == 0
    )
    assert (
        not Store(spark, f"{tmp_path}/live")
        .latest()
        .read("current_prices")
        .filter("model_id = 'new'")
        .isEmpty()
    )
    assert main(["summarize", data_arg, store_arg, f"--output={tmp_path}/summary"]) == 0
    assert [
        main(["replay", store_arg]),
        main(["retire", data_arg, store_arg]),
        main(["profile", store_arg]),
    ] == [0, 0, 0]
    assert main(["refresh", data_arg, f"--output={tmp_path}/all", "--run-id=1"]) == 0


def test_results_are_printed_or_saved_but_never_overwritten(
    store, odd_dir, tmp_path, capsys
):
    assert main(["sql", "SELECT version FROM models", store]) == 0
    assert "007" in capsys.readouterr().out
    save_args = [
        "query",
        "plans.reports.best_per_tier",
        f"--data={odd_dir}",
        f"--save={tmp_path}/out",
        "--format=json",
    ]
    assert [main(save_args), main(save_args)] == [0, 1]


def test_reports_are_printed_in_sorted_order(store, odd_dir, tmp_path, capsys):
    assert (
        main(["query", "plans.reports.value_score_ranking", f"--data={odd_dir}"]) == 0
    )
    ranks = [
        int(rank)
        for rank in re.findall(r"(\d+)\|$", capsys.readouterr().out, re.MULTILINE)
    ]
    assert ranks == sorted(ranks) != []
    assert main(["export", "value_score_ranking", store, f"--output={tmp_path}"]) == 0
    assert re.findall(r"m\d", capsys.readouterr().out) == ["m1", "m2"]
    assert main(["export", "other", store, f"--output={tmp_path}"]) == 1


def test_writes_outputs_to_fixed_paths(store, tmp_path):
    assert (
        main(
            [
                "evaluate",
                "--replicates=3",
                "--fixed-paths",
                store,
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    assert len(list(tmp_path.glob("evaluate/bootstrap_report/*.csv"))) == 1
    options = [*csv_options(tmp_path, FILES), f"--output={tmp_path}"]
    assert main(["refresh-csv", *options, f"--pricing={tmp_path}/absent.csv"]) == 1
    assert main(["refresh-csv", *options]) == 0
    assert any(tmp_path.glob("site/best_per_tier/*.json"))


def test_user_errors_return_exit_code_1(store):
    assert main(["sql", "SELEC", store]) == 1
    assert main(["reports"]) == 1
    assert main(["--help"]) == 0
