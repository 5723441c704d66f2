"""Business rules of the restaurant, as one frozen object with the app's defaults.

Every operator takes its constants from here, so a deployment with other rules
(another tax rate, another idle timeout) passes its own ``Rules`` instead of
editing code.
"""

from __future__ import annotations

import base64
import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Order statuses the kitchen writes, in lifecycle order.
ORDER_STATUSES = ("pending", "preparing", "ready", "closed")
# Statuses an order may carry from older versions of the app; read, never written.
LEGACY_ORDER_STATUSES = ("completed", "cancelled", "ordered")
# Table-session statuses, in lifecycle order; "open" means active or ordered.
SESSION_STATUSES = ("active", "ordered", "closed")
OPEN_SESSION_STATUSES = ("active", "ordered")
# Cart statuses.
CART_STATUSES = ("open", "closed")
# Accepted payment methods and the only payment status the app writes.
PAYMENT_METHODS = ("cash", "card")
PAYMENT_STATUSES = ("confirmed",)
# Menu categories in the order the customer menu shows them.
MENU_CATEGORIES = ("starters", "mains", "sides", "desserts", "drinks")
# Review tags offered by the rating form.
REVIEW_TAGS = ("Service", "Speed", "Food Quality", "Ambiance")
# File extensions accepted for menu photos (compared lower-cased).
PHOTO_EXTENSIONS = ("png", "jpg", "jpeg", "webp")
# Account roles: 1 customer, 2 staff, 3 admin.
ROLE_CUSTOMER, ROLE_STAFF, ROLE_ADMIN = 1, 2, 3
ROLES = (ROLE_CUSTOMER, ROLE_STAFF, ROLE_ADMIN)

# Customer-facing notification text per order status.
STATUS_MESSAGES = {
    "pending": "Your order has been received!",
    "preparing": "Your order is being prepared!",
    "ready": "Your order is ready! Enjoy your meal \U0001f37d\ufe0f",
    "closed": "Your order is ready! Enjoy your meal \U0001f37d\ufe0f",
}

# A 1x1 transparent PNG served when an item has no photo (67 bytes).
PLACEHOLDER_PNG = base64.b64decode(
    "iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAQAAAC1HAwCAAAAC0lEQVR42mNkYAAAAAYAAjCB0C8AAAAASUVORK5CYII="
)

# Declared text limits, in characters.
TEXT_LIMITS = {
    "username": 50,
    "phone_number": 20,
    "email": 255,
    "name": 100,
    "category": 50,
    "status": 50,
    "payment_status": 50,
    "payment_method": 20,
}

# The moment the sample data was exported; the default "now" of time-driven jobs.
DEFAULT_AS_OF = dt.datetime(2024, 2, 15, 12, 0, 0)


@dataclass(frozen=True)
class Rules:
    """Tunable constants of the restaurant's business rules."""

    completed_statuses: tuple[str, ...] = ("ready",)
    tax_rate: Decimal = Decimal("0.06")
    vip_spend: Decimal = Decimal("200.00")
    points_per_dollar_redeemed: int = 100
    default_prep_minutes: int = 10
    idle_timeout_minutes: int = 20
    notification_limit: int = 5
    page_size: int = 10
    dashboard_tables: tuple[int, ...] = tuple(range(1, 16))
    phone_min_digits: int = 7
    phone_max_digits: int = 15


DEFAULT_RULES = Rules()
