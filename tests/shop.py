"""Made-up shop changes as they land on the change topics."""

import json
from datetime import datetime

LANDED = datetime(2026, 3, 2, 12)


def change(offset, topic, op="INSERT", ts=0, **after):
    value = json.dumps({"op": op, "table": topic.removeprefix("trade_"), "database": "shop", "ts": ts, "after": after}, ensure_ascii=False)
    return (str(after.get("id")).encode(), value.encode(), topic, 0, offset, LANDED, 0)


#: Made-up shop changes: two products of one name, one without a change whose lines spell it in several ways,
#: and an order whose first copy has an impossible time.
SHOP = [
    change(0, "trade_product", id="1", p_name="Tea"),
    change(1, "trade_product", id="2", p_name="Tea"),
    change(2, "trade_order_detail", id="1", p_id="1", p_name="Tea", total_price="10", create_time="2026-03-02 08:05:00"),
    change(3, "trade_order_detail", id="2", p_id="2", p_name="Tea", total_price="5", create_time="2026-03-02 08:50:00"),
    change(4, "trade_order_detail", id="3", p_id="9", p_name="cup", total_price="1", create_time="2026-03-02 08:00:00"),
    change(5, "trade_order_detail", id="4", p_id="9", p_name=" Cup ", total_price="2", create_time="2026-03-02 09:00:00"),
    change(6, "trade_order_detail", id="5", p_id="8", p_name=None, total_price=None, create_time="2026-03-02 09:00:00"),
    change(7, "trade_order", id="1", user_id="7", total_price="3", order_time="2026-02-30 08:00:00"),
    change(8, "trade_order", id="1", user_id="7", total_price="4", order_time="2026-03-02 09:10:00"),
    change(9, "trade_order", id="1", user_id="7", total_price="6", order_time="2026-03-02 10:10:00"),
]
TOPIC_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
