"""Settings the ready-made notifier jobs use.

Callers of ``curbside.streaming.alerts.deliver_alerts`` pass their own
addresses and map service.
"""

DEFAULT_FROM_ADDR = "drone-alerts@example.org"
DEFAULT_TO_ADDR = "enforcement-desk@example.org"
DEFAULT_MAP_URL = "https://maps.example.org/staticmap"
