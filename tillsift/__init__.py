"""PySpark jobs that find and explain orders lost to wrongly declined payments."""

from tillsift.plans.job import ReportJob
from tillsift.plans.report import declined_legitimate_report
from tillsift.sources.feeds import read_order_lines, read_payments
from tillsift.sources.sinks import read_report, write_report

__all__ = [
    "ReportJob",
    "declined_legitimate_report",
    "read_order_lines",
    "read_payments",
    "read_report",
    "write_report",
]
