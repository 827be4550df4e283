SELECT * FROM station_states
