"""Jobs on the city fleet's charging network and its coverage of buildings."""
