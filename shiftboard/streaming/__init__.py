"""Structured Streaming: message sources and the report job."""
