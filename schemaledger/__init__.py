"""Version control and auditing for objects across a fleet of SQL databases, built on PySpark."""

from schemaledger.operators.capture import Capture, capture
from schemaledger.session import build_session
from schemaledger.sources.fleet import Fleet

__all__ = ["Capture", "Fleet", "build_session", "capture"]
