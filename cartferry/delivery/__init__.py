"""Send requests to the target from the executors and track delivery state from the replies."""
