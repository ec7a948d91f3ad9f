"""Helpers to capture and inspect the Spark event log for a block of code."""

import json
from contextlib import contextmanager


@contextmanager
def logged_events(spark, folder):
    """Yield a list that is populated with the block's Spark events on exit."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as lines:
        events.extend(map(json.loads, lines))


def get_write_plans(events, path):
    """Return the physical plans that wrote to ``path`` or its subdirectories."""
    plans = (
        event["physicalPlanDescription"]
        for event in _filter_events(events, "SQLExecutionStart")
    )
    return [plan for plan in plans if f"Arguments: file:{path}" in plan]


def get_task_metrics(events):
    return [
        event["Task Metrics"]
        for event in _filter_events(events, "TaskEnd")
        if "Task Metrics" in event
    ]


def _filter_events(events, event_type):
    return (event for event in events if event["Event"].endswith(event_type))
