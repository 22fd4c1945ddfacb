FROM fleet_conformed
