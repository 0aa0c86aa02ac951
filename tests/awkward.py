"""Small input tables that cover the edge cases of each input format.

All data is synthetic, including the deliberately malformed pages, CSV and JSON.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklag.schemas import INPUT_SCHEMAS, REQUESTED_VARIABLES

BASE_TIMESTAMP = datetime(2025, 3, 9, 12)
START_DATE = date(2024, 5, 10)
DAYS = [START_DATE + timedelta(n) for n in range(70)]

ROUTES = {
    "01234": ["HUB", "AAA", "BBB", "NA"],
    "1234": ["NA", "BBB", "AAA", "HUB"],
    "20002": ["HUB", "AAA", "BBB", "NA", "aaa"],
    "30003": ["HUB", "C,C", 'D"D', "HUB"],
    "40004": ["ÉÉÉ", "ÉÉÉ", "𝐙"],
    "5/../5": ["SOLO"],
    "60006": ["HUB", "AAA", "DEAD END"],
}

SUMMARY = "[['Stations','On time','Late','avg'],['AAA',2,1,10],['BBB',0,2,30]]"
SERIES = """[
 [{'type':'date'},{'label':'AAA'},{'label':'BBB'}],
 [new Date(2024,4,31),0,20], [new Date(2024,5,1),35,null], [new Date(2024,11,31),-5,40]]"""


def make_page_html(
    summary: str = SUMMARY, series: str = SERIES, before: str = ""
) -> str:
    return (
        f'<html>{before}<script src="a.js"></script><SCRIPT data-note="a>b">\r\n'
        f"et.rsStat.primaryData = {summary};\net.rsStat.tooltipData\t={series};</SCRIPT\n></html>"
    )


def _make_page_rows() -> list[tuple]:
    labels = """[{},{'label':'AAA'},{"label":"O'Hare"},{'label':'AAA'},{'x':1},'bare',{'label':null}]"""
    make_names_script = "<script>var et={{}},stnname={};</script>".format
    pages = {
        "Valley_Exp_01234.html": make_page_html(),
        "Another_Name_01234.html": make_page_html(series=SERIES.replace("35", "36")),
        "_Leading_Space_1234.html": make_page_html(
            before="<!-- <script>tooltipData</script> -->😀"
        ),
        "A+B 100% (x) [y] {z} & 'q': é_20002.html": make_page_html(),
        "A+B 100%25 (x) [y] {z} #é_20003.html": make_page_html(),
        "70007.html": make_page_html(
            before="<script>// primaryData comes later</script>"
        ),
        "Odd_Cells_70008.html": make_page_html(
            "[['n','Stations','Stations','Late','late',null,'avg'],"
            "[5.0,'AAA','x','7',2.5,1,'12.5'],[1,'AAA'],[1,2,3,4,5,6,7,8],[],[1,'',1,1,1,1,'NaN']]",
            f"[{labels},[new Date(2024,1,29),1,'2','x',true,[1],1e2],[new Date(2023,1,29),1],"
            "[new Date(2024,12,1),1],['2024-06-01',' 3','5d',-0.5],['2024-6-1',1],[null],[],"
            "[new Date(2024,1,29),7],[new Date(99999999999,0,1)],[new Date(0,0,1)],"
            """["new Date(2024,0,1)",1],[new Date(2024,0,2),'a,"b"',"new Date(2024,0,1)"],"""
            "[new Date(2024,0,3),1,2,3,4,5,6,7]]",
        ),
        "Void_70009.html": make_page_html(
            "[['Stations'],['AAA'],]", "[[{}],[new Date(2024, 0, 1)]]"
        ),
        "Void_70010.html": make_page_html(
            "[['Stations']] + [1]", "[[{label:'A'}],[undefined]]"
        ),
        "Void_70011.html": make_page_html("[['Stations'],null]", "[[{}],[NaN]]"),
        "Void_70012.html": make_page_html(
            "[['Stations'],[new Date(2024,0,1)]]", "[1,2]"
        ),
        "Bare_70013.html": make_page_html(
            "[['Stations','avg']]", "[[{},{'label':'AAA'}]]"
        ),
        "Bare_70014.html": make_page_html("[]", "[]"),
        "Second_Try_70015.html": make_page_html(
            f"[['old'],\n['x']];et.rsStat.primaryData={SUMMARY}"
        ),
        "No_Stations_70016.html": make_page_html(
            "[['Halts','Late','avg'],['AAA',1,2]]"
        ),
        "Cut_70017.html": make_page_html()[:-30],
        "Open_Comment_70018.html": make_page_html(before="<!-- never closed "),
        "Tags_70019.html": make_page_html(
            before="<scripts>x</scripts><script/>a<!--<script>b</script>"
        ),
        "Names_70021.html": make_page_html(
            before=make_names_script("{'AAA':'AAA Jn','NA':\"O'{x}\",'NEW':'New'}")
        ),
        "Names_70022.html": make_page_html(
            before=make_names_script("{'NA':'Replaced','NA':'Another'}")
        ),
        "Names_70023.html": make_page_html(before=make_names_script("{NA:'Void'}")),
        "Empty_70020.html": "",
        "No_Number_.html": make_page_html(),
        "Dots_...html": make_page_html(),
        "Valley_Exp_30003.html.tmp": make_page_html(),
        "Valley_Exp_30003.HTML": make_page_html(),
    }
    return [
        (*entry, BASE_TIMESTAMP + timedelta(hours=n // 2))
        for n, entry in enumerate(pages.items())
    ]


def _make_csv_file_rows() -> list[tuple]:
    make_summary_csv = (
        "Train,Stations,Late,Avg Delay (in min)\n{0},{1},3,7.5\n{0},BBB,5.0,\n".format
    )
    make_series_csv = (
        "Train,Date,AAA,BBB\n{0},2024-05-12,1,\n{0},2024-06-03,4.0,x\n".format
    )
    files = {
        "raw_csv/20002/notes.txt": "",
        "raw_csv/stray.txt": "",
        "raw_csv/80001/primary.csv": 'Train,Stations,"Late, a ""bit""",avg\r\n\r\n80001,NA,1,2',
        "raw_csv/80001/time_series.csv": "Train,Date,NA\n",
        "raw_csv/80002/primary.csv": "\n\r\n",
        "raw_csv/80002/time_series.csv": "Train,Date\n80002,2024-01-01,9\n",
        "raw_csv/80003/primary.csv": make_summary_csv("80003", "AAA"),
        "raw_csv/80004/old/primary.csv": make_summary_csv("80004", "AAA"),
        "parsed_csv/80003/primary.csv": "",
        "parsed_csv/90001/primary.csv": make_summary_csv("90001", "NA"),
        "parsed_csv/90001/time_series.csv": make_series_csv("90001"),
        "parsed_csv/_old/90001/primary.csv": make_summary_csv("90001", "BBB"),
        "parsed_csv/_old/a=b/time_series.csv": make_series_csv("90001").replace(
            "06-03", "07-04"
        ),
        "parsed_csv/90002/primary.csv": make_summary_csv("90002", "AAA"),
        "parsed_csv/90002/time_series.csv": "Date,AAA,Train,AAA,Date,\n"
        "2024-02-30,1,x\n2024-06-20,1,90002,2,,3\n2024-06-01\n2024-05-20,+2,,-.5\n",
        "parsed_csv/90003/primary.csv": make_summary_csv("90003", "unknown"),
        "parsed_csv/90004/primary.csv": make_summary_csv("90004", ""),
        "parsed_csv/90005/primary.csv": "late,LATE,late,,a.b`c,station,Train\n"
        "1,2,3,4,5.5,6,90005\n1\n",
        "parsed_csv/90006/primary.csv": "Train,Stations,Only in a header\n",
        "parsed_csv/90006/time_series.csv": "Train,Day,AAA\n90006,2024-01-01,1\n",
        "parsed_csv/90007/time_series.csv": "Train,Date\n90007,2024-01-01,1\n",
        "parsed_csv/90007/old_primary.csv": make_summary_csv("90007", "AAA"),
        "weather/one/weather.csv": "date,weathercode,dew,train_no,rain_sum,precipitation_sum\n"
        "2024-01-01,63.0,1,01234,1.5,2\n2024-01-01,6.5,1,,NA\nsoon,1,1,1,1\n",
        "weather/two/weather.csv": "",
        "weather.csv": "train_no,date\n1,2024-01-01\n",
    }
    return list(files.items())


def _make_catalog_rows() -> list[tuple]:
    def make_entry(train_no, name):
        return {"train_no": train_no, "name": name, "distance_km": "~9"}

    old_categories = {
        "regional": [make_entry("01234", "Old Name"), {"name": "No number"}, {}],
        "empty": [],
        "express": [
            make_entry("01234", "Valley Exp"),
            make_entry("1234", " Leading Space\t"),
        ],
    }
    new_categories = {
        "Express": [
            make_entry(str(n), f"\tNew é {n} ")
            for n in (30003, 40004, 50005, 50006, 50007)
        ],
        "express": [
            make_entry("1234", None),
            make_entry("70020", "Empty"),
            make_entry("20002", "Renamed"),
        ],
    }
    return [
        (7, json.dumps({"total_trains": 5, "categories": old_categories}, indent=2)),
        (9, json.dumps({"total_trains": 99, "categories": new_categories})),
        (
            3,
            json.dumps(
                {
                    "total_trains": "many",
                    "categories": {"z": [make_entry("20002", "Lost")]},
                }
            ),
        ),
        (10, json.dumps({"total_trains": 1, "categories": old_categories})[:-1]),
        (11, json.dumps({"categories": old_categories}) + " trailing"),
        (12, "{'total_trains': 0}"),
        *enumerate(
            ["", "{}", "[]", "null", '{"total_trains": 0, "categories": null}'],
            start=13,
        ),
    ]


def _make_station_rows() -> list[tuple]:
    def make_feature(code, lat, lon, state="North", zone="Z1"):
        properties = {"code": code, "name": f"{code} Jn", "state": state, "zone": zone}
        return {"properties": properties | {"lat": lat, "long": lon}, "geometry": None}

    features = [
        make_feature("AAA", 26.125, 91),
        make_feature("AAA", 1, 1),
        make_feature("BBB", None, 91.3, state=None),
        make_feature("NA", 26.25, 91.125, zone=None),
        make_feature("HUB", 26.3, 91.2, state="South"),
        make_feature(None, 1, 2),
        make_feature("SEAM", 10, 179.95),
        make_feature("POLE", 89.9, -100),
        make_feature("ZERO", -0.1, -0.125),
        {"properties": None},
        {},
    ]
    later_json = json.dumps(
        {"features": [make_feature("BBB", 26, 91), make_feature("aaa ", 26, 91)]}
    )
    return [
        (5, later_json),
        (2, json.dumps({"features": features}, indent=1)),
        (1, later_json[:-2]),
        (8, "{}"),
    ]


def _make_weather_archive_rows(rng: random.Random) -> list[tuple]:
    grid_points = [
        (26.25, 91.0),
        (26.25, 91.25),
        (10.0, -180.0),
        (89.75, 80.0),
        (0.0, 0.0),
    ]
    return [
        (*point, day, rng.choice([0, 45, 61, 95, None]), *_random_readings(rng, 9))
        for point in grid_points
        for day in DAYS
        if rng.random() < 0.9
    ]


def _random_readings(rng: random.Random, count: int) -> list[float | None]:
    return [
        rng.choice([None, -1.0, 0.0, 0.0, 0.1, 3.3, 10.0, 24.7, 101.0])
        for _ in range(count)
    ]


def make_weather_response(days: list[str], value: float = 1.5, **overrides) -> str:
    daily = {name: [value] * len(days) for name in REQUESTED_VARIABLES}
    return json.dumps(
        {"daily": daily | {"time": days, "weather_code": [61] * len(days)} | overrides}
    )


def _make_weather_response_rows() -> list[tuple]:
    days = ["2024-05-10", "2025-01-01", "2025-01-01", "2025-02-30"]
    responses = [
        ("01234", 429, make_weather_response(days)),
        (
            "01234",
            200,
            make_weather_response(
                days, rain_sum=[None, 1, 2, 3, 4], daylight_duration=None
            ),
        ),
        ("01234", 200, make_weather_response(days[:2], 7.0)),
        ("90001", 299, make_weather_response(days)),
        ("90002", 200, make_weather_response(days, rain_sum=[1])),
        ("90002", 200, make_weather_response(days)),
        ("1234", 200, make_weather_response(days, weather_code=None)),
        ("1234", 200, make_weather_response(days)[:-1]),
        ("1234", 200, make_weather_response(days) + "]"),
        ("1234", 200, make_weather_response([])),
        *(
            ("1234", 200, body)
            for body in (None, "", "[]", "<html>", "{}", '{"daily": {}}')
        ),
        ("1234", None, None),
    ]
    rows = [
        (100 - n, train_no, BASE_TIMESTAMP + timedelta(minutes=n), status, body)
        for n, (train_no, status, body) in enumerate(responses)
    ]
    return rows + rows[1:6]


def _make_page_response_rows(rng: random.Random) -> list[tuple]:
    responses = [
        ("30003", 0, 503, "busy"),
        ("30003", 30, 200, make_page_html() + "😀"),
        ("30003", 30, 200, "later"),
        ("40004", 0, 204, None),
        ("50005", 0, 404, None),
        ("50005", 31, 302, None),
        ("50006", 5, 301, None),
        ("50006", 5, None, None),
        ("70020", 0, 200, make_page_html()),
        *(
            ("loop", rng.randrange(900), rng.choice([429, None, 200]), None)
            for _ in range(50)
        ),
    ]
    rows = [
        (
            n,
            train_no,
            BASE_TIMESTAMP + timedelta(minutes=minute),
            status,
            "/moved",
            body,
        )
        for n, (train_no, minute, status, body) in enumerate(responses)
    ]
    return rows + rows[::3]


def _make_delay_history_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for train_no, default_route in ROUTES.items():
        prior_year_days = [day - timedelta(366) for day in DAYS[:3]]
        for batch_idx, days in enumerate(
            [DAYS + prior_year_days, DAYS[40:50] * 2, DAYS[45:55]]
        ):
            loaded_at = datetime(2024, 8, 1, 0, 0, 0, batch_idx)
            for row_pos, day in enumerate(days):
                route = default_route[::-1][:3] if day.day in (7, 8) else default_route
                extra_delay = 80 if day.day in (14, 15, 16) else 0
                for station_pos, station in enumerate(
                    route if rng.random() < 0.9 else []
                ):
                    delay = rng.choice(
                        [None, -2.5, 0.0, 0.5, 15.0, 15.5, 16.0, 31.0, 60.0, 900.0]
                    )
                    if train_no == "60006":
                        delay = None if station == "DEAD END" else 0.1
                    elif delay is not None:
                        delay += extra_delay
                    row = (
                        train_no,
                        day,
                        station_pos,
                        station,
                        delay,
                        row_pos,
                        loaded_at,
                    )
                    if rng.random() < 0.95:
                        rows.append(row)
    return [
        *rows,
        *rows[::5],
        ("silent", START_DATE, 3, "QUIET", None, 0, BASE_TIMESTAMP),
    ]


def _make_train_weather_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            train_no,
            day,
            *_random_readings(rng, 8),
            rng.choice([1, 45, None]),
            BASE_TIMESTAMP + timedelta(batch_idx),
        )
        for train_no in ("01234", "1234", "20002", "60006", "no runs")
        for batch_idx, days in enumerate([DAYS[2:], DAYS[30:40]])
        for day in days
        if rng.random() < 0.9
    ]
    return rows + rows[::4]


def _make_festival_rows() -> list[tuple]:
    duplicate_row = ("Fair", date(2024, 6, 1), date(2024, 6, 4))
    return [
        duplicate_row,
        duplicate_row,
        ("Fair", date(2024, 6, 1), date(2024, 6, 6)),
        ("fair ", date(2024, 6, 4), date(2024, 6, 4)),
        ("Reversed", date(2024, 7, 9), date(2024, 7, 2)),
        ("Open", date(2024, 5, 20), None),
    ]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    html_with_marker = (
        "track( <script>a</script><script>Track(</script><script>x.track(1)</script>"
    )
    tables = {
        "catalog_files": _make_catalog_rows(),
        "csv_files": _make_csv_file_rows(),
        "delay_history": _make_delay_history_rows(rng),
        "festivals": _make_festival_rows(),
        "history_pages": _make_page_rows(),
        "page_responses": _make_page_response_rows(rng),
        "pages": [
            (1, "a", html_with_marker),
            (2, "b", None),
            (3, None, "<script>track("),
        ],
        "station_files": _make_station_rows(),
        "train_weather": _make_train_weather_rows(rng),
        "weather_archive": _make_weather_archive_rows(rng),
        "weather_responses": _make_weather_response_rows(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
