"""A Spark warehouse for hourly weather observations that arrive late and get revised."""

import logging

__version__ = "0.1.0"

# Leave logging configuration to the application.
logging.getLogger(__name__).addHandler(logging.NullHandler())
