SELECT adv_addr AS key,
       printf('{"sniffer_addr": "%s", "adv_addr": "%s", "datetime": %.6f}',
              sniffer_addr, adv_addr, (epoch_us(datetime) // 1000) / 1000.0) AS value
FROM location_history
