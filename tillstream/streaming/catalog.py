"""Registry of streaming jobs by name. Each factory takes a SparkSession and a job directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from tillstream.operators import dashboard
from tillstream.schemas import TRANSACTION_TOPIC, USER_TOPIC
from tillstream.streaming.alerts import FailedPaymentAlerts
from tillstream.streaming.carts import CartContents, CartOutcomes
from tillstream.streaming.dedup import DistinctUserEvents
from tillstream.streaming.job import TableJob
from tillstream.streaming.panels import LivePanels
from tillstream.streaming.sessions import UserSessions
from tillstream.streaming.windows import ActiveUsers, SalesWindows

JOBS: dict[str, Callable[[SparkSession, str], TableJob]] = {
    "sales-panels": partial(
        LivePanels, topic=TRANSACTION_TOPIC, panels=dashboard.SALES_PANELS
    ),
    "activity-panels": partial(
        LivePanels, topic=USER_TOPIC, panels=dashboard.ACTIVITY_PANELS
    ),
    "sales-windows": SalesWindows,
    "active-users": ActiveUsers,
    "distinct-events": DistinctUserEvents,
    "sessions": UserSessions,
    "cart-outcomes": CartOutcomes,
    "cart-contents": CartContents,
    "payment-alerts": FailedPaymentAlerts,
}
