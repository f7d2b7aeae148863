"""Cartferry migrates a web shop's customers, gift cards, orders and products to a new platform."""

from cartferry.delivery.transport import HeaderFile, HttpTransport
from cartferry.plans.migration import Migration, Mode
from cartferry.session import build_session
from cartferry.settings import Settings
from cartferry.sources.extracts import Shop

__all__ = [
    "HeaderFile",
    "HttpTransport",
    "Migration",
    "Mode",
    "Settings",
    "Shop",
    "build_session",
]
