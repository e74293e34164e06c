"""Edge-case rows to append to the example tables. All values, including contact details, are synthetic."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staycourse.columns import MODEL_INPUTS, REQUEST_FIELDS
from staycourse.sources import schemas

COURSE_RUN = ("BBB", "2024J")
SPECIAL_CHARS_COURSE_RUN = ("O'X ${é}\\", "2024J")
FIXED_TIMESTAMP = datetime(2026, 6, 1, 12, tzinfo=timezone.utc)

VALID_REQUEST = dict(
    zip(REQUEST_FIELDS, "BBB 0 60 -20 2 1 0 55.5 3 20 5 5 5 5 6 4 1".split())
)


def _make_extract_rows() -> dict[str, list[tuple]]:
    demographics = ("F", "NA", "HE Qualification", "10-20", "0-35", 0, 60, "N")
    raw_days = [
        "30",
        "31",
        "0",
        "-3",
        "",
        "  ",
        " ? ",
        "+5",
        "1e3",
        "12\n",
        "1234567890",
        "٣",
        "007",
        "-0",
        None,
    ]
    return {
        "courses": [
            ("?", "2024J", 1),
            (" ? ", "2024J", None),
            ("ZZZ", "", 5),
            ("ZZZ", " ", 6),
        ],
        "assessments": [
            (*COURSE_RUN, 1, None, "30", None),
            (*COURSE_RUN, 2, " Exam ", "5", 1.0),
            (*COURSE_RUN, 3, "exam", "-2", 0.0),
            (*COURSE_RUN, 4, "TMA", "31", 1.0),
            (*COURSE_RUN, 5, "TMA", "7", 1.0),
            (*COURSE_RUN, 5, "TMA", "7", None),
        ],
        "vle_sites": [
            (1, *COURSE_RUN, "", "", " "),
            (2, *COURSE_RUN, "NA", "1.0", "?"),
            (3, *COURSE_RUN, None, None, "-1"),
        ],
        "student_info": [
            *(
                (*COURSE_RUN, student_id, *demographics, "Withdrawn")
                for student_id in range(len(raw_days))
            ),
            (*COURSE_RUN, 20, *[None] * 9),
            (*COURSE_RUN, 21, " ? ", "", *demographics[2:], "Pass"),
            (*COURSE_RUN, 22, *demographics, "Pass"),
            (*COURSE_RUN, 22, *demographics, None),
            (*COURSE_RUN, 23, "Missing", *demographics[1:], "Fail "),
            (*COURSE_RUN, 24, *demographics[:3], "10-20%", *demographics[4:], "Pass"),
            (*COURSE_RUN, 24, *demographics, "Pass"),
            (*COURSE_RUN, 25, "F", None, *demographics[2:], "Pass"),
            (*COURSE_RUN, 25, None, "F", *demographics[2:], "Pass"),
            (*COURSE_RUN, 26, *demographics[:4], "", *demographics[5:], "pass"),
            *(
                (*SPECIAL_CHARS_COURSE_RUN, student_id, *demographics, "Fail")
                for student_id in (-1, -2, -3)
            ),
        ],
        "student_registration": [
            *(
                (*COURSE_RUN, student_id, "-10", day)
                for student_id, day in enumerate(raw_days)
            ),
            (*COURSE_RUN, 20, "?", "40"),
            *((*COURSE_RUN, student_id, "", "?") for student_id in range(21, 29)),
            (*COURSE_RUN, 29, "-500", "99"),
            *(
                (*SPECIAL_CHARS_COURSE_RUN, student_id, "0", "?")
                for student_id in (-1, -2, -3)
            ),
            ("LONE", "2024B", 1, "0", "?"),
        ],
        "student_assessment": [
            (1, 21, 30, None, "?"),
            (3, 21, -1, 1, " 66.50 "),
            (1, 23, 31, 0, "50"),
            (3, 23, None, 0, "50"),
            (2, 27, 1, 0, "10"),
            (1, 27, 5, 0, "5."),
            (3, 27, 5, 0, "70"),
            (3, 27, 50, 0, "70"),
            (5, 28, 5, 0, "70"),
        ],
        "student_vle": [
            *(
                (*COURSE_RUN, 21, site_id, day, 2, FIXED_TIMESTAMP)
                for site_id in (-65, -1, 0, 63, 64, 2**62, None)
                for day in (0, 29, 30)
            ),
            (*COURSE_RUN, 23, 1, -1, 4, FIXED_TIMESTAMP),
            (*COURSE_RUN, 27, 1, 30, 4, FIXED_TIMESTAMP),
            (
                *COURSE_RUN,
                28,
                1,
                8,
                -7,
                datetime(2024, 10, 31, 23, 59, 59, tzinfo=timezone.utc),
            ),
            (*COURSE_RUN, 28, 1, 8, None, datetime(2024, 11, 1, tzinfo=timezone.utc)),
            (*COURSE_RUN, 29, None, None, None, FIXED_TIMESTAMP),
            ("BBB ", "later", 21, 1, 3, 1, FIXED_TIMESTAMP),
        ],
    }


def _make_delivery_rows() -> list[tuple]:
    header = ",".join(schemas.REGISTRATIONS.columns)
    registration_csvs = [
        "",
        "\n\r\n",
        header,
        f" {header}\nBBB,2024J,1,1,1",
        f'\n{header}\r\n\r\n"BBB",2024J, 21 ,"?",\r\n?,2024J,5,1,1\nBBB,2024J,,1,1\nBBB,2024J,0,1,2\nBBB,2024J,0,3,4',
        f"{header}\nBBB,2024J,0,5,?\nBBB,2024J,1,-10,31\n,,999999999999999999,1,1",
        f"{header}\nBBB,2024J,2, ?,1",
        f"{header}\nBBB,2024J,2,x,1\nBBB,2024J,2,1",
        f"{header}\nBBB,2024J,2,1,1,",
        f"{header}\n \nBBB,2024J,2,1,1",
    ]
    student_info_csv = (
        ",".join(schemas.STUDENT_INFO.columns)
        + '\nBBB,2024J,1,NA,"Côte, ""Upper""\x85",, ? ,"",,60,"?",ÿ\n'
    )
    files = [
        *(("student_registration", text) for text in registration_csvs),
        ("student_info", student_info_csv),
        ("courses", header),
    ]
    return [
        (file_id, FIXED_TIMESTAMP, table, text.encode("latin-1"))
        for file_id, (table, text) in enumerate(files)
    ]


def _make_upload_rows() -> list[dict]:
    overrides = [
        {},
        {
            "code_module": " bbb ",
            "studied_credits": "060.00",
            "sex": "f",
            "learner_ref": "nobody@example.org",
        },
        {
            "date_registration": None,
            "mean_score_by_30": " ",
            "n_banked_by_30": "",
            "sex": "F",
        },
        {
            "n_due_by_30": "0",
            "n_submitted_by_30": "-0",
            "learner_ref": "+00 (555) 010-0000",
        },
        {
            "clicks_pre_start": "999999999",
            "mean_score_by_30": "0.0005",
            "learner_ref": "0123456789\n",
        },
        {"active_days_0_29": "0", "distinct_sites_0_29": "0", "mean_score_by_30": "20"},
        {"first_active_day": "25", "mean_score_by_30": "20", "sex": " M"},
        *(
            {"studied_credits": text}
            for text in ("60.", ".5", "6e1", "\t60", "60\n", "60.5", "29", "?", None)
        ),
        {"code_module": "ZZZ", "first_active_day": "x"},
        {"code_module": "", "clicks_wk1": "-1"},
        {"n_submitted_by_30": "3", "clicks_0_29": "21"},
        {"clicks_0_29": "21"},
    ]
    return [
        {
            "request_id": -index,
            "upload_id": index % 2,
            "received_at": FIXED_TIMESTAMP,
            **VALID_REQUEST,
            **override,
        }
        for index, override in enumerate(overrides)
    ]


def _make_score_rows() -> list[tuple]:
    boundary_scores = (
        0.0,
        0.29,
        0.57,
        0.2,
        0.5932,
        0.5462,
        0.6329,
        0.8,
        0.999,
        1.0,
        0.11699999999999999,
    )
    cases = [
        *(
            ("2022J", True, score, score, True, None, gender)
            for score in boundary_scores
            for gender in ("F", "M", "Missing")
        ),
        *(
            ("2021B", False, score, None, outcome, None, "X'")
            for score in boundary_scores
            for outcome in (True, False, None)
        ),
        ("2021B", False, 0.4, 0.4, False, False, "only negatives"),
        ("2021B", False, 0.4, 0.4, True, False, "one positive"),
        ("2020B", True, 0.3, 0.9, False, False, "X'"),
        ("2030B", True, 0.7, 0.1, True, True, None),
        ("2031B", True, 0.7, None, None, None, "F"),
    ]
    return [
        (-index, FIXED_TIMESTAMP, "BBB", *case, None, None, None, None)
        for index, case in enumerate(cases)
    ]


def _make_explanation_rows() -> list[dict]:
    contribution_cases = [
        None,
        {},
        {"clicks_wk1": 0.0, "code_module": -2.0, "clicks_wk2": 2.0},
        dict.fromkeys(MODEL_INPUTS, 0.5),
    ]
    common_fields = {
        "schema_version": 1,
        "created_utc": FIXED_TIMESTAMP,
        "model_info": {},
        "request_sha256": "",
        "inputs": {},
    }
    decision_fields = {
        "risk_score": 0.1,
        "threshold": 0.5,
        "decision_rule": "single",
        "flagged": True,
    }
    return 3 * [
        {
            "explanation_id": f"{index:032x}",
            **common_fields,
            **decision_fields,
            "contributions": contributions,
        }
        for index, contributions in enumerate(contribution_cases, start=1)
    ]


def write_with_edge_case_rows(data_dir: str, output_dir: Path) -> None:
    rows_by_table = {
        **_make_extract_rows(),
        "extract_files": _make_delivery_rows(),
        "cohort_uploads": _make_upload_rows(),
        "score_history": _make_score_rows(),
        "explanation_log": _make_explanation_rows(),
        "model_nodes": [],
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(table.column_names, row, strict=True))
            )
            for row in rows
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
