"""Topic health monitoring: consumer lag, throughput and message loss."""
