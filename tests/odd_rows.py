"""Edge-case test rows. All data, including the corrupted text, is synthetic."""

import hashlib
import html
import json
from itertools import count
from math import inf, nan

from ridegauge.schema import SOURCE_COLUMNS
from tests.support import (
    NOON,
    FEATURE_RECORD,
    make_drift_document,
    make_experiment,
    make_log_record,
    make_rental,
    make_report,
    make_request,
    run,
    make_feature_scores_document,
    make_scored_hour,
    make_scrape,
    version,
)

CSV_HEADER = ",".join(SOURCE_COLUMNS)


def make_csv_line(instant, **changes) -> str:
    row = {**make_rental(instant), **changes}
    return ",".join(str(row[name]) for name in SOURCE_COLUMNS)


def make_delivery(file_id: int, content: str | None, **changes) -> dict:
    digest = hashlib.md5((content or "").encode()).hexdigest()
    base_fields = {
        "file_id": file_id,
        "city_id": 1,
        "file_name": "hours.csv",
        "delivered_at": NOON,
    }
    return {**base_fields, "expected_md5": digest, "content": content, **changes}


def page(
    payload, tag_template: str = '<iframe srcdoc="{}"></iframe>', escapes: int = 1
) -> str:
    text = (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )
    script = f"<script>var  report_dashboard_a1={text} ;\nvar additional_graphs_a1 = {{}};</script>"
    for _ in range(escapes):
        script = html.escape(script)
    return f"<html><body>{tag_template.format(script)}</body></html>"


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows by table name, with keys that do not collide with the generated data."""
    return {
        "hourly_rentals": _make_rentals(),
        "rental_files": _make_deliveries(),
        "scored_hours": _make_scored_hours(),
        "predict_requests": _make_requests(),
        "prediction_log": _make_prediction_log(),
        "metric_scrapes": _make_scrapes(),
        "report_files": _make_reports(),
        "code_labels": [],
        **_make_tracking_tables(),
    }


def _make_rentals() -> list[dict]:
    ids = count(9_000_010)
    dates = [
        "2023-02-30",
        "2023-4-03",
        "2023-04-03 ",
        "2023-04-03\n",
        "2023-04-3T",
        "",
        "2024-02-29",
    ]
    return [
        *[make_rental(9_000_001)] * 3,
        *[make_rental(9_000_002), make_rental(9_000_002, cnt=11)] * 2,
        *[
            make_rental(9_000_003),
            make_rental(9_000_003, temp=nan),
            make_rental(9_000_003, temp=nan),
        ],
        *[make_rental(9_000_004), make_rental(9_000_004, station_id=2)],
        make_rental(-5),
        *(make_rental(next(ids), dteday=day) for day in dates),
        *(
            make_rental(next(ids), hum=value)
            for value in (inf, -inf, -1e-9, 0.0, 1.0, 1e-300, None)
        ),
        *(
            make_rental(next(ids), city_id=901, station_id=9001, yr=year % 2)
            for year in range(64)
        ),
        make_rental(next(ids), city_id=902, station_id=9002, yr=1, dteday="2024-04-01"),
        make_rental(
            next(ids), city_id=903, station_id=9003, casual=None, mnth=40, weathersit=-3
        ),
        make_rental(
            next(ids), station_id=9004, casual=2**63 - 1, registered=2**63 - 1, cnt=0
        ),
    ]


def _make_deliveries() -> list[dict]:
    def join_lines(*lines: str) -> str:
        return "\n".join(lines) + "\n"

    valid_csv = join_lines(CSV_HEADER, make_csv_line(1), make_csv_line(2))
    contents = [
        "\ufeff" + valid_csv.replace("\n", "\r\n\r\n"),
        "\n" + valid_csv.rstrip("\n"),
        join_lines(CSV_HEADER),
        join_lines(
            CSV_HEADER,
            make_csv_line("1.0", hr=" 3.0 ", temp=".5", hum="+5e-1", cnt="1e1"),
        ),
        join_lines(
            CSV_HEADER, make_csv_line(2**53), make_csv_line(2**53 + 1, season='"2"')
        ),
        join_lines(CSV_HEADER, make_csv_line(1), make_csv_line("1.0")),
        join_lines(CSV_HEADER, make_csv_line(1), make_csv_line(2) + ","),
        join_lines(f"{CSV_HEADER},hr", make_csv_line(1) + ",9"),
        join_lines(
            f'"note, ""free""",{CSV_HEADER}',
            '"two\n\nlines, one cell",' + make_csv_line(1),
            '5" pipe,' + make_csv_line(2),
        ),
        join_lines(CSV_HEADER, make_csv_line(1), '"cut, in the middle'),
        *(
            join_lines(CSV_HEADER, make_csv_line(1, hr=cell))
            for cell in ("3.5", "1d", "0x1p3", "NaN", "", "3e10", "-0", "٣")
        ),
        *(
            join_lines(CSV_HEADER, make_csv_line(1, temp=cell))
            for cell in ("1e999", "Infinity", "1f", "1.5", "0.", "1_0")
        ),
        join_lines(CSV_HEADER, make_csv_line(1, dteday="2023-02-29")),
        "",
        None,
    ]
    return [
        *(
            make_delivery(9000 + index, content)
            for index, content in enumerate(contents)
        ),
        make_delivery(9100, valid_csv, expected_md5=None),
        make_delivery(
            9101,
            valid_csv,
            expected_md5=make_delivery(0, valid_csv)["expected_md5"].upper(),
        ),
    ]


def _make_scored_hours() -> list[dict]:
    ids = count(9_000_000)
    null_features = dict.fromkeys(FEATURE_RECORD)
    return [
        *(
            make_scored_hour(
                next(ids), city_id=901, model_version="exact", prediction=10.0, season=9
            )
            for _ in range(31)
        ),
        *(
            make_scored_hour(
                next(ids), city_id=902, model_version="zero", target=0, prediction=0.0
            )
            for _ in range(2)
        ),
        make_scored_hour(
            next(ids), city_id=902, model_version="single", yr=1, prediction=-3.5
        ),
        *(make_scored_hour(next(ids), city_id=903, **null_features) for _ in range(3)),
        *(
            make_scored_hour(next(ids), city_id=904, prediction=nan, hr=hour)
            for hour in range(9)
        ),
        make_scored_hour(next(ids), city_id=905, yr=7),
    ]


def _make_prediction_log() -> list[dict]:
    ids = (f"odd-{number:03}" for number in count())
    return [
        *(
            make_log_record(next(ids), index, city_id=city)
            for city in (901, 903, 906)
            for index in range(30)
        ),
        *(
            make_log_record(next(ids), 400, city_id=904, prediction=inf, season=77)
            for _ in range(30)
        ),
        *(
            make_log_record(
                next(ids),
                city_id=902,
                confidence=boundary,
                temp=boundary,
                latency_ms=nan,
            )
            for boundary in (0.3, 0.6, 0.8)
        ),
        make_log_record(next(ids), delay=10, prediction=100.0, model_version=None),
        make_log_record(next(ids), delay=10.001, prediction=-1.0, confidence=inf),
        *[make_log_record("odd-repeated", -500_000, delay=900_000)] * 3,
    ]


def _make_scrapes() -> list[dict]:
    format_counter = (
        'rental_inference_total{{output_class="odd",endpoint="/predict"}} {}'.format
    )
    edge_case_lines = [
        r'escapes{path="C:\\new",say="a \"b\", c=\"d\"} 1",lines="x\ny",empty=""} -1.5e-3',
        "\tmodel:padded +Inf \r",
        "no_value",
        'cut{label="x',
        "unquoted{a=b} 1",
        "9starts_with_digit 1",
        "two_values 1 2",
        "typed 1d",
        *(f"DRIFT_{letter} 1" for letter in "hgfedcbZ"),
        'rental_inference_total_created{endpoint="/predict"} 5',
        "data_drift_flag 0",
        "data_drift_flag 1",
    ]
    return [
        make_scrape(
            "odd:1",
            0,
            "\n".join([format_counter(5), format_counter(10), *edge_case_lines]),
        ),
        *[make_scrape("odd:1", 30, format_counter(14))] * 2,
        make_scrape("odd:1", 60, format_counter("NaN") + "\ndata_drift_flag NaN"),
        make_scrape("odd:1", 7200, format_counter(3)),
        make_scrape("odd:down", 59.999, None),
    ]


def _make_requests() -> list[dict]:
    valid_json = json.dumps(FEATURE_RECORD)
    single_bodies = [
        *(valid_json + suffix for suffix in (" x", "}", "]", ",1", valid_json, " \n")),
        valid_json.replace("{", '{"hr": 99, ', 1),
        valid_json.replace("}", ', "hr": 99}'),
        valid_json.replace("0.5", "NaN"),
        valid_json.replace("0.5", "1e999"),
        valid_json.replace("0.5", "-0.0"),
        valid_json + " " * (262_144 - len(valid_json)),
        valid_json.replace("}", ', "pad": "' + "é" * 140_000 + '"}'),
        *(
            {**FEATURE_RECORD, "hr": value}
            for value in (" 8.0 ", 8.5, True, "8d", 1e1, None, [8], "\u00a08")
        ),
        *(
            {**FEATURE_RECORD, "temp": value}
            for value in (0.123456785, 4e-9, 0.999999996, "1e-5", 1)
        ),
        {**FEATURE_RECORD, "Temp": 0.5, "yr": None, "it's.odd": 1},
        {},
        [],
        "null",
        "",
        {"records": [FEATURE_RECORD]},
    ]
    batch_bodies = [
        *({"records": [FEATURE_RECORD] * size} for size in (0, 1, 100, 101)),
        *(
            {"records": records}
            for records in (
                None,
                FEATURE_RECORD,
                [FEATURE_RECORD, None],
                [FEATURE_RECORD, 3],
                [{}] * 101,
                "[]",
            )
        ),
        {"records": [FEATURE_RECORD], "other": None},
        *(
            {"records": [invalid_record, FEATURE_RECORD]}
            for invalid_record in ("", [], [FEATURE_RECORD], valid_json, True)
        ),
        *(
            f'{{"records": {first}, "records": [{valid_json}]}}'
            for first in ("3", "[]", "{}", "[3, {}]")
        ),
        *(
            f'{{"records": [{valid_json}], "records": {last}}}'
            for last in ("3", "[]", "null", "[3]")
        ),
        {
            "records": [
                {**FEATURE_RECORD, "hum": 2},
                FEATURE_RECORD,
                {**FEATURE_RECORD, "season": 0, "extra": 1},
            ]
        },
    ]
    return [
        *(
            make_request(f"odd-{index}", body)
            for index, body in enumerate(single_bodies)
        ),
        *(
            make_request(f"odd-batch-{index}", body, "/predict/batch")
            for index, body in enumerate(batch_bodies)
        ),
        make_request("odd-endpoint", None, "/PREDICT"),
    ]


def _make_reports() -> list[dict]:
    ids = count(9_000_000)
    drift_document = make_drift_document(
        zeta=True, hum=True, alpha=False, wind_dir=True, yr=True
    )
    drift_table = drift_document["metrics"][0]
    dataset_drift_result = {
        "dataset_drift": "true",
        "number_of_columns": 3.5,
        "share_of_drifted_columns": 0.0625,
    }
    drift_reports = [
        {
            "metrics": [
                3,
                None,
                {"metric": ["DataDriftTable"]},
                drift_table,
                *make_drift_document(later=True)["metrics"],
            ]
        },
        {"metrics": [{"metric": "DataDriftTable", "result": []}, drift_table]},
        {"metrics": [{"metric": "DatasetDriftMetric", "result": dataset_drift_result}]},
        {"metrics": drift_table},
        make_drift_document(temp="true", hum=1, **{"a.b'c": True, "": None}),
        json.dumps(make_drift_document(temp=True, hum=True, again=False)).replace(
            "again", "temp"
        ),
        *(
            f'{{"metrics": {first}, ' + json.dumps(drift_document)[1:]
            for first in ("[]", "3", '{"a": [1]}')
        ),
        json.dumps(drift_document).replace('"result"', '"result": 3, "result"'),
        json.dumps(drift_document).replace("}}}}", '}}, "drift_by_columns": null}}'),
        {
            "metrics": [
                {
                    "metric": "DataDriftTable",
                    "result": {"drift_by_columns": '{"temp": {}}'},
                }
            ]
        },
        {
            "metrics": [
                {
                    "metric": "DataDriftTable",
                    "result": {"drift_by_columns": {"hr": 3, "temp": {}}},
                }
            ]
        },
        json.dumps(make_drift_document(temp=True)) + "{}",
        {},
        [],
    ]
    scores = [
        make_feature_scores_document(
            num__hum=-4,
            cat__wind_dir_3=50,
            num__x_cos_sin=7,
            NUM__hr=1,
            other__season_2=150,
            gone="9",
        ),
        make_feature_scores_document(num__temp=0, num__hum=0.0),
        {
            "all_features_ranked_by_f_score": [
                3,
                {"f_score": 1},
                {"feature": 5, "f_score": 1},
                {"feature": "a"},
            ]
        },
        {"all_features_ranked_by_f_score": "none"},
    ]
    summaries = [
        {
            "alert": True,
            "drifted_features": ["season", "season", 3, None, "novel"],
            "threshold": 0,
        },
        {
            "alert": True,
            "drift_share_inputs_only": "0.5",
            "drift_share_inputs_only_unweighted": 0.03125,
        },
        {
            "alert": True,
            "skipped": True,
            "drift_share_inputs_only": 12.5,
            "threshold": -1,
        },
        {"alert": True, "drift_share_inputs_only": -0.1, "threshold": "high"},
        {
            "alert": "yes",
            "drift_share_inputs_only": 0.19,
            "drifted_features": ["season", "novel", "hum"],
        },
    ]
    counters = [
        {"label": "Drifted Columns", "value": 3},
        "loose",
        {"label": " ", "value": "x"},
        {"value": 1},
        {"label": "Columns", "value": 9},
        {"label": " Drifted Columns", "value": " 4 "},
        {"label": "dataset DRIFT é &hearts;", "value": 0.5},
    ]
    payload = {
        "widgets": [
            None,
            {"params": {"counters": "none"}},
            {"params": {"counters": counters}},
        ]
    }
    pages = [
        page(payload),
        page(
            payload,
            "<iframe srcdoc=''></iframe><IFRAME title='a > srcdoc=\"b\"' SRCDOC = '{}'>",
            escapes=2,
        ),
        page(payload, '<!-- <iframe srcdoc="{}"> -->'),
        page(payload, '<iframe data-srcdoc="{}"></iframe>'),
        page({}),
        page("{broken}"),
        page(payload)[:200],
    ]
    return [
        *(
            make_report(next(ids), "drift_report.json", content, 900)
            for content in drift_reports
        ),
        *(
            make_report(next(ids), "feature_scores.json", content, 900 + n)
            for n, content in enumerate(scores)
        ),
        *(
            make_report(next(ids), "drift_summary.json", content, 900, n + 1)
            for n, content in enumerate(summaries)
        ),
        make_report(next(ids), "drift_summary.json", summaries[0], 902),
        *(make_report(next(ids), "odd.html", content, 900) for content in pages),
    ]


def _make_tracking_tables() -> dict[str, list[dict]]:
    def make_run(run_id: str, *metrics, experiment_id: int = 901, **changes) -> dict:
        return run(run_id, *metrics, experiment_id=experiment_id, **changes)

    edge_case_tags = {
        "Note": ' a, "b" \\ \r\nc\r',
        "note": "\t tiny ",
        "it's `odd`": "#é\\",
        "blank": " ",
        "none": None,
    }
    trial_fields = {"parent_run_id": "odd-parent", "metrics": {"cv_rmse": 5.0}}
    return {
        "experiments": [
            *(make_experiment(number, f"odd_{number}") for number in range(901, 906)),
            make_experiment(906, None, "drift"),
            make_experiment(907, None, "drift"),
            make_experiment(908, "odd_901"),
        ],
        "tracking_runs": [
            make_run(
                "odd-a",
                0.9,
                status=None,
                params={"gate_passed": None, "Validation.Passed": "TRUE"},
            ),
            make_run(
                "odd-b", 0.9, experiment_id=908, status="finished", tags=edge_case_tags
            ),
            make_run(
                "odd-c", 0.99, params={"gate-passed": "no", "validation_passed": "true"}
            ),
            make_run(
                "odd-d", 0.99, nan, run_name=" Run12\t", tags={"author": "\tÉVA "}
            ),
            make_run(
                "odd-e",
                0.8,
                2.675,
                experiment_id=902,
                run_name=None,
                params={"max_depth": None},
            ),
            make_run("odd-f", 0.8, 60.0, experiment_id=903, end_time=0),
            make_run("odd-g", 0.7, experiment_id=904),
            make_run("odd-h", 0.8, experiment_id=999, run_name="Hourly baseline, MEAN"),
            make_run(
                "odd-i",
                experiment_id=906,
                metrics={"drifted_features": -2.9, "total_features": inf},
            ),
            *(
                make_run(f"odd-trial-{n}", run_name=f"hpo_trial_{n}", **trial_fields)
                for n in ("007", 7, 0, 10**9 - 1, 10**9)
            ),
        ],
        "model_versions": [
            version(
                "odd_901",
                "9",
                "odd-a",
                "Production",
                tags={"test_r2": "0.5", "run_id": "odd-a"},
            ),
            version("odd_901", "10", None, "Production", source="runs:/odd-a/model"),
            version(
                "odd_902",
                "latest",
                "odd-f",
                "Production",
                tags={"test_r2": "inf", "metric.test_r2": " .7"},
            ),
            version("odd_902", "0", None, None, source="runs:/model"),
            version(
                "odd_903", "1", "odd-e", "Production", tags={"source_run_id": "odd-f"}
            ),
        ],
        "run_artifacts": [
            {"run_id": "odd-e", "path": "model/model.bin"},
            {"run_id": "odd-e", "path": "preprocessor/preprocessor.bin"},
            {
                "run_id": "odd-e",
                "path": "metrics.json",
                "content": '{"test": {"rmse": 80}}',
            },
            {"run_id": "odd-g", "path": "Model/model.bin"},
            {
                "run_id": "odd-g",
                "path": "metrics.json",
                "content": '{"test": {"rmse": "1"}}',
            },
        ],
    }
