"""A small edge-case dataset. All names, places and malformed records are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from tablewood.sources.schemas import TABLES

NAN, INF = float("nan"), float("inf")

NAMES = [
    "Doe, Mlle. Ann",
    "Doe, Capt. Al",
    "Doe, Dr. Ann B. C",
    "Doe, Dona. Ann",
    "Doe, Don. Al",
    "Doe, Mr. Al",
    "Doe, MRS. Ann",
    "Doe, Rev. Al, Jr.",
    "Doe, Rev. Al, Jr",
    "Doe,  Miss. Ann",
    "Doe, . Ann",
    "Doe, Lady. Ann\n",
    "Doe,\r\n Roe, Sir. Al",
    "Ann Doe",
    "",
    None,
]

ADDRESSES = [
    "800 Block of ELM ST",
    "12345 Block of ELM ST",
    "800 block of ELM ST",
    "A Block of 1 Block of 2 Block of X",
    "7 Block of ",
    "OAK ST / ELM ST",
    "B ST / A ST / C ST",
    "A / B / ",
    " / A",
    "OAK/ELM",
    "0 Block of OAK ST / ELM ST",
    "PLAZA\nZ ST / Y ST\nB / A",
    "Z / Y\r\n5 Block of Q ST\nrear",
    "\U0001f332 WAY / Ａ WAY",
    "",
    None,
]

TIMESTAMPS = [
    datetime(2002, 12, 31, 23, 59, 59),
    datetime(2003, 1, 1, 15, 59, 59, 999999),
    datetime(2003, 1, 1, 16),
    datetime(2003, 1, 1, 17),
    datetime(2003, 1, 1, 17, 0, 0, 1),
    datetime(2003, 1, 2, 7),
    datetime(2003, 1, 3, 4),
    datetime(2003, 1, 3, 10),
    datetime(2003, 1, 4, 9),
    datetime(2003, 1, 5, 9),
    datetime(2003, 1, 6, 9),
    datetime(2003, 1, 7, 9),
    datetime(2006, 4, 2, 2, 30),
    datetime(2006, 10, 29, 1, 30),
    datetime(2010, 3, 14, 2, 30),
    datetime(2010, 3, 14, 3, 30),
    datetime(2010, 10, 16, 17, 30),
    datetime(2010, 10, 17, 0, 30),
    datetime(2010, 11, 7, 1, 30),
    datetime(2015, 5, 14, 23),
    datetime(2015, 5, 15),
    datetime(1969, 12, 30, 12),
    datetime(2030, 1, 1),
    None,
]

SUN_DAYS = [
    ("2003-01-01", "3:00:00 PM", "12:50:00 AM"),
    ("2003-01-02", "3:00:00 PM", "01:00:00 AM"),
    ("2003-01-03", "12:00:00 PM", "6:00:00 PM"),
    ("2003-01-04", "6:00:00 AM", "6:00:00 AM"),
    ("2003-01-05", "14:07:31", "1:00:00 AM"),
    ("2003-01-07", "6:00:00 AM", "6:00:00 PM"),
    ("2003-1-6", "6:00:00 AM", "6:00:00 PM"),
    ("2006-04-02", "0:30:00 AM", "1:00:00 PM"),
    ("2006-10-29", "9:00:00 AM", "1:00:00 PM"),
    ("2010-03-14", "6:00:00 am", None),
    ("2010-10-17", "3:00:00 PM", "1:00:00 AM"),
    ("2010-11-07", "8:00:00 AM", "9:00:00 AM"),
    ("2015-05-15", "3:00:00 PM\n", "1:00:00 AM"),
    ("soon", None, None),
]

WEATHER_DAYS = [
    ("2003-01-01", 10.5, "Fog"),
    ("2003-01-02", None, "Rain"),
    ("2003-01-03", -400.0, "rain"),
    ("2003-01-04", NAN, ""),
    ("2003-01-05", 3.0, "Fog"),
    ("2003-01-06", 4.0, "Fog"),
    ("2003-01-07 ", 5.0, "Hail"),
    ("2003-02-30", 6.0, "Hail"),
    ("2006-04-02", 7.0, "Clear"),
    ("2006-10-29", INF, "Clear"),
    ("2010-03-14", 9.0, "Fog"),
    ("2010-10-17", 9.5, "Fog"),
    ("2010-11-07", 0.0, "Rain"),
    ("2015-05-15", 1.0, "Rain"),
]

SHAPES = [
    (
        "ring",
        "POLYGON ((0 0, 30 0, 30 30, 0 30, 0 0), (10 10, 20 10, 20 20, 10 20, 10 10))",
    ),
    ("overlap", "polygon((25 25,25 45,45 45,45 25,25 25))"),
    ("wedge", " POLYGON\n( ( 4e1  0 , +60. 0,60 20 ,\t40 .0 ) ) "),
    (
        "islands",
        "MULTIPOLYGON (((0 50, 10 50, 10 60, 0 60, 0 50)), ((50 50, 60 50, 55 60, 50 50)))",
    ),
    ("ring", "POLYGON ((12 12, 18 12, 18 18, 12 18, 12 12))"),
    ("twice", "polygon((25 25,25 45,45 45,45 25,25 25))"),
    ("nothing", "POLYGON EMPTY"),
    ("open", "POLYGON ((-9 -9, 99 -9, 99 99, -9 99))"),
    ("thin", "POLYGON ((-9 -9, 99 99, -9 -9))"),
    ("cut", "POLYGON ((-9 -9, 99 -9, 99 99, -9 -9)"),
    ("tall", "POLYGON ((0 0 1, 9 0 1, 9 9 1, 0 0 1))"),
    ("dot", "POINT (5 5)"),
    (
        "",
        "MULTIPOLYGON(((-6 30,11 30,11 46,-6 46,-6 30)),((4 34,21 34,21 46,4 46,4 34)))",
    ),
]

PASSENGER_LINES = {
    "train": [
        '1,0,3,"Doe, Mr. Al ""Bo"", Jr",male,28,0,0,T 1,5.9458,,S',
        '1,0,3,"Doe, Mr. Al ""Bo"", Jr",male,28,0,0,T 1,5.9458,,S',
        ',,,"",,,,,,,,',
        '"2","1","+3", padded ,F,.5,-1,007,back\\,1e2,"\\", ',
        '3,1,1,5" tall,male,NaN,0,0,T,7.,,S',
        '4,1,1,"Doe, cut',
        '5,1,1,"Doe"x,male,1,0,0,T,1,,S',
        '6,1,1,Doe,male,1,0,0,T,1,,"',
        "7,1.0,1,Doe,male,1,0,0,T,1,,S",
        "8,1,2147483648,Doe,male,1,0,0,T,1,,S",
        "9223372036854775808,1,1,Doe,male,1,0,0,T,1,,S",
        "9,1,1,Doe,male,1d,0,0,T,1,,S",
        "10,1,1,Doe,male,1,0,0,T,1,,S,",
        "11;1;1;Doe;male;1;0;0;T;1;;S",
        "passenger_id,survived,pclass,full_name,sex,age,sib_sp,parch,ticket,fare,cabin,embarked",
        "",
    ],
    "test": ['12,2,"Roe, Mme. É",female,,1,2,T,0,C1,', "13,1,1,Doe,male,1,0,0,T,1,,S"],
    "other": ["14,2,Roe,female,3,,2,T,0,C1,Q"],
}

INCIDENT_LINES = {
    "train": [
        '2003-01-01 10:00:00,"NOISE, NIGHT","SAID ""HI"", 7\\B",Wednesday,EAST,OPEN,A / B,5,5',
        "2010-03-14 02:30:00,THEFT,,Sunday,WEST,,1 Block of ELM ST,-1.5,2",
        "2003-02-30 10:00:00,THEFT,,,,,,1,2",
        "2003-01-01 24:00:00,THEFT,,,,,,1,2",
        "2003-1-1 10:00:00,THEFT,,,,,,1,2",
        "2003-01-01T10:00:00,THEFT,,,,,,1,2",
        "2003-01-01 10:00:00,THEFT,,,,,,n/a,2",
        ",,,,,,,,",
    ],
    "test": [
        "1,2003-01-02 07:00:00,Thursday,EAST,A / B,5,5",
        "1,2003-01-03 07:00:00,,,,,",
        "1,yesterday,Friday,EAST,A / B,5,5",
        "2,2003-01-05 09:00:00,Sunday,NEW,9 Block of NEW ST,27,27",
        ",2003-01-02 07:00:00,Thursday,EAST,A / B,5,5",
        "9000000000000,2003-01-02 07:00:00,Thursday,EAST,A / B,5,5",
        "9000000000000,2003-01-02 08:00:00,Thursday,EAST,A / B,5,5",
        "-70000000,,,,,,",
        '3,2003-01-02 07:00:00,Thursday,EAST,"A / B,5,5',
        "",
    ],
    "other": ["2,2003-01-01 09:00:00,Sunday,OLD,9 Block of OLD ST,1,1"],
}

SUN_BODIES = [
    '{"results":{"sunrise":"3:25:10 PM","sunset":"12:01:55 AM"},"status":"OK"}',
    ' {"status": 7,\n "results": {"sunset": "6:00:00 PM", "sunrise": "06:00:00 AM"}}\n',
    '{"results":{"sunrise":"1:00:00 PM","sunset":"1:00:00 PM"}}',
    '{"results":{"sunrise":"\\u0031:00","Sunset":"1:00:00 PM"}}',
    '{"results":{}}',
    '{"results":{"sunrise":"3:25:10 PM","length":9}}',
    '{"results":{"sunrise":"3:25:10 PM","sunset":null}}',
    '{"results":{"sunrise":["3:25:10 PM"]}}',
    '{"results":""}',
    '{"results":[]}',
    '{"Results":{}}',
    '[{"results":{}}]',
    '{"results":{}} and more',
    '{"results":{"sunrise":"3:2',
    "{'results':{}}",
    "<html>closed</html>",
    "",
    None,
]

DAILY_FILES = [
    '[\n{"date":"2003-01-01","temperatureC":1.25,"weather":"F\\u00f6g"},\n{"date":"2003-01-01"}\n]',
    '[{"Date":"x","date":7,"temperatureC":"3","weather":null},{}]',
    '[{"sunrise":"junk","sunset":{"a":1}}]',
    '[{"temperatureC":-3},{"temperatureC":2.5e1},{"temperatureC":true}]',
    '[{"date":"2003-01-01"},',
    '[{"date":"2003-01-01"}] ]',
    '[{"date":"2003-01-01"},null]',
    '[{"date":"2003-01-01"},4]',
    '{"date":"2003-01-01"}',
    "[]",
    "",
    None,
]


def make_reading_line(temperature, condition):
    return f"1:00 AM,{temperature},1,2,3,4,S,5,-,N/A,,{condition},180,stamp"


def make_weather_bodies():
    fog = make_reading_line("1.5", "Fog")
    rain = make_reading_line("-9999", "Rain")
    edge_cases = [
        make_reading_line(t, "Hail") for t in ("N/A", "", "1.", ".5", "+1", " 1", "1e1")
    ]
    return [
        "\n".join(["", "header", rain, fog, rain, fog, ""]),
        "\r\n".join(
            [
                "",
                "header",
                fog,
                make_reading_line("2", ""),
                make_reading_line("3", ""),
                "short",
                "",
                "",
            ]
        ),
        "\r".join(
            [
                "",
                "header",
                *edge_cases,
                make_reading_line("4", "rain"),
                rain,
                "0,7,,,,,,,,,,Sleet",
            ]
        ),
        "\n".join(["header", fog, rain]),
        "\n".join(["", "header", "0,7,,,,,,,,,", *edge_cases]),
        "\n\r\n\r",
        "\nheader\n",
        fog,
        "",
        None,
    ]


def tables():
    rng = random.Random(5)

    def make_rows(count, **choices):
        """Generate rows that cover every value of every column, in random combinations."""
        columns = {}
        for name, values in choices.items():
            columns[name] = [values[n % len(values)] for n in range(count)]
            rng.shuffle(columns[name])
        return [dict(zip(columns, values)) for values in zip(*columns.values())]

    def make_passengers(ids):
        return make_rows(
            len(ids),
            passenger_id=ids,
            survived=[0, 0, 0, 1, 1, 2, None],
            pclass=[1, 2, 2, 10, 10, None],
            full_name=NAMES,
            sex=["male", "female", "male", "Male", "", None],
            age=[0.5, 22.0, 22.0, 71.3, NAN, INF, None],
            sib_sp=[0, 0, 1, 3, None],
            parch=[0, 0, 0, 2, 2, None],
            fare=[0.0, 7.25, 512.3292, -INF, None],
            embarked=["S", "C", "s", " ", "", None],
        )

    def make_incidents(count, **choices):
        coordinates = [
            *map(float, range(-5, 66, 5)),
            -0.0,
            90.0,
            -181.0,
            1e300,
            NAN,
            INF,
            None,
        ]
        return make_rows(
            count,
            dates=TIMESTAMPS,
            day_of_week=[
                "Friday",
                "Sunday",
                "Wednesday",
                "friday",
                " Saturday",
                "",
                None,
            ],
            address=ADDRESSES,
            x=coordinates,
            y=coordinates,
            **choices,
        )

    def make_line_records(lines_by_layout):
        records = []
        for layout, lines in lines_by_layout.items():
            arrived_at = datetime(2016, 3, 9) - timedelta(days=len(records))
            metadata = {
                "file_name": f"{layout}.csv",
                "layout": layout,
                "arrived_at": arrived_at,
            }
            for line_no, line in enumerate([lines[0], *lines], start=1):
                records.append(
                    {
                        **metadata,
                        "line_id": len(records),
                        "line_no": line_no,
                        "raw_line": line,
                    }
                )
        return records

    def make_fetch_records(bodies):
        days = [
            date(2002, 12, 31),
            date(2003, 1, 1),
            date(2003, 1, 2),
            date(2003, 1, 4),
        ]
        days += [date(2009, 7, 1), date(2015, 5, 14), date(2015, 5, 15)]
        records = make_rows(
            60,
            fetch_id=range(60),
            station_id=[-1, 2, 2**40],
            lat=["1.50", "1.5"],
            lng=["-2"],
            obs_date=days,
            fetched_at=[datetime(2016, 3, day) for day in (1, 8, 9)],
            body=bodies,
        )
        out_of_range = {
            **records[0],
            "fetch_id": 98,
            "station_id": 7,
            "obs_date": days[0],
        }
        failed_fetch = {
            **records[0],
            "fetch_id": 99,
            "station_id": 8,
            "obs_date": days[2],
            "body": None,
        }
        return [*records, *records[:25], out_of_range, failed_fetch, failed_fetch]

    train = make_incidents(
        400,
        category=["THEFT", "THEFT", "theft", "NOISE, NIGHT", "CAFÉ/BAR.", "", None],
        descript=["x", None],
        pd_district=["EAST", "WEST", "east", "EAST ", "", None],
    )
    shapes = [{"name": name, "polygon": wkt} for name, wkt in SHAPES]
    polygon_files = [json.dumps(shapes), json.dumps(shapes)[:-9], "[]", None]
    invalid_shapes = [{"name": "a"}, {**shapes[0], "name": 1}]
    polygon_files += [json.dumps([shapes[0], shape]) for shape in invalid_shapes]
    test = make_incidents(
        150, id=range(150), pd_district=["EAST", "NORTH", "10", "2", None]
    )
    files = [
        (kind, body) for kind in ("weather", "sun", "notes") for body in DAILY_FILES
    ]
    files += [("polygons", body) for body in polygon_files]
    return {
        "passengers_train": make_passengers(range(-20, 130)),
        "passengers_test": make_passengers(range(100, 150)),
        "passenger_lines": make_line_records(PASSENGER_LINES),
        "incidents_train": [*train, *train[:9], *[train[0]] * 20, {}, {}],
        "incidents_test": test,
        "incident_lines": make_line_records(INCIDENT_LINES),
        "weather_pages": make_fetch_records(make_weather_bodies()),
        "sun_replies": make_fetch_records(SUN_BODIES),
        "lookup_files": [
            {"file_id": n, "kind": kind, "body": body}
            for n, (kind, body) in enumerate(files)
        ],
        "city_weather": [
            dict(zip(TABLES["city_weather"], day)) for day in WEATHER_DAYS
        ],
        "city_sun": [dict(zip(TABLES["city_sun"], day)) for day in SUN_DAYS],
        "neighborhoods": [
            {"ordinal": n * 3, "neighborhood": name, "wkt": wkt}
            for n, (name, wkt) in reversed(list(enumerate(SHAPES)))
        ],
    }
