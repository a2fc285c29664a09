"""From an appointment to the orders that followed it and their revenue at the till.

Each order belongs to the latest attended appointment of its customer and
department, at most a few months before it.  That as-of match runs on dates:
a customer has at most one row per day, department and side, and time is cut
into blocks as long as the window, so no group to search holds more than two
blocks of days, however often a customer comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemix.config import APPOINTMENT_WINDOW_DAYS, ATTENDED_STATUS
from storemix.functions import month_start

ORDER_KEYS = ["num_trn", "num_rgrpcli", "num_ray"]
#: Columns that tie a till line to an order line.
LINE_KEYS = ["num_ett", "num_trn", "num_art", "num_ligne", "num_rgrpcli"]


def appointments_by_department(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per appointment and department of its type, with whether it was attended.

    Repeated rows of an appointment count once.  An appointment is attended
    when its customer is known, it is not cancelled and its status says so or
    is missing.  A type without a department is left out.
    """
    status = F.col("appointment_status")
    attended = (F.col("customer_group_number").isNotNull() & (F.col("appointment_canceled_flag") == 0)
                & (status.isNull() | (status == ATTENDED_STATUS)))
    return (appointments.dropDuplicates(["appointment_id"])
            .join(departments.distinct(), F.col("calendar_sub_type") == F.col("nom_du_rdv"))
            .select("appointment_id", "customer_group_number", "appointment_begin_date", "numrayon",
                    F.coalesce(attended, F.lit(False)).alias("attended")))


def latest_appointments(order_days: DataFrame, attended: DataFrame, days: int) -> DataFrame:
    """For each (num_rgrpcli, num_ray, dat_trn), the latest appointment 0 to ``days`` days before.

    ``attended`` has one row per attended appointment and department; of those
    on one day the lowest id counts.  Days without a match are left out.
    """
    block = F.floor(F.unix_date("_day") / (days + 1))
    visits = (attended.groupBy(F.col("customer_group_number").alias("num_rgrpcli"), F.col("numrayon").alias("num_ray"),
                               F.col("appointment_begin_date").alias("_day"))
              .agg(F.min("appointment_id").alias("_id"))
              # An appointment can be the latest one for orders of its own block and of the next.
              .withColumn("_block", F.explode(F.array(block, block + 1)))
              .withColumn("_visit", F.struct("_day", F.col("_id").alias("appointment_id"))))
    wanted = (order_days.select("num_rgrpcli", "num_ray", F.col("dat_trn").alias("_day"), "dat_trn").distinct()
              .withColumn("_block", block))
    # On the same day the appointment comes first: nulls sort before order days.
    before = Window.partitionBy("num_rgrpcli", "num_ray", "_block").orderBy("_day", F.col("dat_trn").asc_nulls_first())
    return (visits.drop("_id").unionByName(wanted, allowMissingColumns=True)
            .withColumn("_latest", F.last("_visit", ignorenulls=True).over(before))
            .where(F.col("dat_trn").isNotNull() & (F.datediff("dat_trn", "_latest._day") <= days))
            .select("num_rgrpcli", "num_ray", "dat_trn", "_latest.appointment_id"))


def till_revenue(order_lines: DataFrame, ticket_lines: DataFrame) -> DataFrame:
    """Revenue at the till of each order that has any, by :data:`ORDER_KEYS`.

    A till line pays an order line of the same store, order, article, line and
    customer.  Repeated till lines all count, repeated order lines once.
    """
    paid = (ticket_lines.select("num_ett", F.col("num_cde").alias("num_trn"), "num_art",
                                F.col("num_ligcde").alias("num_ligne"), "num_rgrpcli", "mnt_ttcdevbu")
            .dropna(subset=LINE_KEYS).groupBy(*LINE_KEYS).agg(F.sum("mnt_ttcdevbu").alias("ca_ttc")))
    lines = order_lines.withColumn("num_ligne", F.col("num_ligtrn") + 1).select(*LINE_KEYS, "num_ray").distinct()
    return lines.join(paid, LINE_KEYS).groupBy(*ORDER_KEYS).agg(F.sum("ca_ttc").alias("ca_ttc"))


def appointment_sales_funnel(appointments: DataFrame, departments: DataFrame, order_lines: DataFrame,
                             ticket_lines: DataFrame, days: int = APPOINTMENT_WINDOW_DAYS) -> DataFrame:
    """Per month and department: appointments, visits, visits with an order, orders and their revenue.

    An order is one order number, customer and department, dated its earliest
    line.  Orders without such an appointment, or of unknown customers, are
    left out.
    """
    made = appointments_by_department(appointments, departments)
    known = order_lines.dropna(subset=["num_rgrpcli", "num_ray"])
    orders = known.groupBy(*ORDER_KEYS).agg(F.min("dat_trn").alias("dat_trn"),
                                            F.count("cod_offori").alias("_quotes"))
    visits = latest_appointments(orders, made.where("attended"), days)
    sold = (orders.join(visits, ["num_rgrpcli", "num_ray", "dat_trn"])
            .join(till_revenue(known, ticket_lines), ORDER_KEYS, "left")
            .groupBy("appointment_id", F.col("num_ray").alias("numrayon"))
            .agg(F.count(F.lit(1)).alias("_orders"), F.count_if(F.col("_quotes") > 0).alias("_quoted"),
                 F.sum("ca_ttc").alias("_revenue")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return (made.join(sold, ["appointment_id", "numrayon"], "left")
            .groupBy(month_start("appointment_begin_date").alias("mois"), "numrayon")
            .agg(F.count(F.lit(1)).alias("nb_rdv"), F.count_if("attended").alias("nb_venus"),
                 F.count("_orders").alias("nb_rdv_vente"), total("_orders").alias("nb_commandes"),
                 total("_quoted").alias("nb_commandes_devis"),
                 total("_revenue").cast("decimal(28,2)").alias("ca_ttc")))
