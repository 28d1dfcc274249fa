"""parley: Spark jobs for the data work behind chat and retrieval services.

Every operator is an ordinary DataFrame or Structured Streaming transform.
Remote services (encoders, chat models, page fetchers, message senders) are
passed in by the caller as picklable factories, so the jobs run offline in
tests and against real services in production.
"""

__version__ = "0.1.0"
