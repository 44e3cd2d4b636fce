SELECT * FROM by_state_delivery
