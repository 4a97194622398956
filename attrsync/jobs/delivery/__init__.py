"""Jobs that deliver requests or report on deliveries."""
