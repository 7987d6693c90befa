"""Topic and job monitoring: traffic, verdict rates, consumer offsets and deliveries."""
